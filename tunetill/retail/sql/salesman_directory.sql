SELECT DISTINCT * FROM (FROM salesman_lo UNION ALL FROM salesman_ny) ORDER BY name NULLS FIRST
