SELECT * FROM (FROM salesman_lo UNION ALL FROM salesman_ny)
