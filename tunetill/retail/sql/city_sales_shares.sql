WITH totals AS (
    SELECT s.name, s.city, sum(purch_amt::DECIMAL(28, 8))::DECIMAL(18, 2) AS total
    FROM (FROM customer_lo UNION FROM customer_ny) c
    JOIN retail_orders o ON o.customer_id = c.customer_id
    JOIN (FROM salesman_lo UNION FROM salesman_ny) s ON s.salesman_id = o.salesman_id
    GROUP BY ALL
)
SELECT city, count(*) AS n_salesmen, sum(total)::DOUBLE AS amount,
    sum(total)::DOUBLE / nullif(sum(sum(total)) OVER (), 0) AS share
FROM totals
GROUP BY city
