WITH sales AS (
    SELECT date_trunc('month', order_date)::DATE AS month, s.city, s.name, purch_amt
    FROM (FROM customer_lo UNION FROM customer_ny) c
    JOIN retail_orders o ON o.customer_id = c.customer_id
    JOIN (FROM salesman_lo UNION FROM salesman_ny) s ON s.salesman_id = o.salesman_id
)
SELECT (3 - bit_count(grouping(month, city, name)))::INT AS depth, month, city, name,
    count(*) AS n_orders, coalesce(sum(purch_amt::DECIMAL(28, 8)), 0)::DECIMAL(18, 2) AS amount
FROM sales
GROUP BY ROLLUP (month, city, name)
HAVING count(*) > 0
