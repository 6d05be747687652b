SELECT 'orders' AS table_name, count(*) AS n_rows FROM retail_orders
UNION ALL SELECT 'customer_lo', count(*) FROM customer_lo
UNION ALL SELECT 'customer_ny', count(*) FROM customer_ny
UNION ALL SELECT 'salesman_lo', count(*) FROM salesman_lo
UNION ALL SELECT 'salesman_ny', count(*) FROM salesman_ny
