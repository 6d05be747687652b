WITH customers AS (
    SELECT customer_id, CASE WHEN count(*) = 1 THEN 'single'
        WHEN count(DISTINCT c) = 1 THEN 'repeated' ELSE 'conflicting' END AS status
    FROM (FROM customer_lo UNION ALL FROM customer_ny) c GROUP BY customer_id
), salesmen AS (
    SELECT salesman_id, CASE WHEN count(*) = 1 THEN 'single'
        WHEN count(DISTINCT s) = 1 THEN 'repeated' ELSE 'conflicting' END AS status
    FROM (FROM salesman_lo UNION ALL FROM salesman_ny) s GROUP BY salesman_id
)
SELECT date_trunc('month', file_date)::DATE AS month,
    if(o.customer_id IS NULL, 'missing', coalesce(c.status, 'unknown')) AS customer_status,
    if(o.salesman_id IS NULL, 'missing', coalesce(s.status, 'unknown')) AS salesman_status,
    count(*) AS n_orders, coalesce(sum(purch_amt::DECIMAL(28, 8)), 0)::DECIMAL(18, 2) AS amount
FROM retail_orders o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN salesmen s ON s.salesman_id = o.salesman_id
GROUP BY ALL
