SELECT * FROM (FROM customer_lo UNION ALL FROM customer_ny)
