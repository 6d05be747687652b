WITH totals AS (
    SELECT s.name, s.city, sum(purch_amt::DECIMAL(28, 8))::DECIMAL(18, 2) AS total_purch_amt
    FROM (FROM customer_lo UNION FROM customer_ny) c
    JOIN retail_orders o ON o.customer_id = c.customer_id
    JOIN (FROM salesman_lo UNION FROM salesman_ny) s ON s.salesman_id = o.salesman_id
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY name NULLS FIRST, city NULLS FIRST) AS name_position,
    CASE WHEN total_purch_amt IS NOT NULL
        THEN rank() OVER (ORDER BY total_purch_amt DESC NULLS LAST) END AS sales_rank
FROM totals
