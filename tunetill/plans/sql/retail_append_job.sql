-- CSV cannot tell empty text from null.
WITH customers AS (
    SELECT * REPLACE (nullif(cust_name, '') AS cust_name, nullif(city, '') AS city)
    FROM (FROM customer_lo UNION ALL FROM customer_ny)
), salesmen AS (
    SELECT * REPLACE (nullif(name, '') AS name, nullif(city, '') AS city)
    FROM (FROM salesman_lo UNION ALL FROM salesman_ny)
)
SELECT s.name, s.city, coalesce(sum(purch_amt), 0) AS tot_purch_amt
FROM customers c
LEFT JOIN retail_orders o ON o.customer_id = c.customer_id
LEFT JOIN salesmen s ON s.salesman_id = o.salesman_id
GROUP BY ALL
