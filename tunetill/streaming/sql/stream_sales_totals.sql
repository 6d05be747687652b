WITH latest AS (
    FROM retail_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY file_date DESC, purch_amt DESC NULLS LAST,
            order_date DESC NULLS LAST, customer_id DESC NULLS LAST, salesman_id DESC NULLS LAST
    ) = 1
)
SELECT s.salesman_id, count(*) AS n_orders,
    coalesce(sum(purch_amt::DECIMAL(28, 8)), 0)::DECIMAL(18, 2) AS amount
FROM latest
LEFT JOIN (SELECT DISTINCT salesman_id FROM (FROM salesman_lo UNION ALL FROM salesman_ny)) s
    ON s.salesman_id = latest.salesman_id
GROUP BY s.salesman_id
