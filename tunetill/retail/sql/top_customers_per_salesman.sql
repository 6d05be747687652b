WITH spent AS (
    SELECT salesman_id, customer_id, cust_name, count(*) AS n_orders,
        coalesce(sum(purch_amt::DECIMAL(28, 8)), 0)::DECIMAL(18, 2) AS amount
    FROM retail_orders
    JOIN (
        SELECT customer_id, min(cust_name) AS cust_name
        FROM (FROM customer_lo UNION ALL FROM customer_ny) GROUP BY customer_id
    ) USING (customer_id)
    WHERE salesman_id IN (SELECT salesman_id FROM (FROM salesman_lo UNION ALL FROM salesman_ny))
    GROUP BY ALL
)
SELECT salesman_id,
    row_number() OVER (PARTITION BY salesman_id ORDER BY amount DESC, customer_id)::INT AS rank,
    customer_id, cust_name, n_orders, amount
FROM spent
QUALIFY rank <= 3
