WITH latest AS (
    FROM retail_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY file_date DESC, purch_amt DESC NULLS LAST,
            order_date DESC NULLS LAST, customer_id DESC NULLS LAST, salesman_id DESC NULLS LAST
    ) = 1
), rates AS (
    SELECT salesman_id, max(commission) AS rate
    FROM (FROM salesman_lo UNION ALL FROM salesman_ny) GROUP BY salesman_id
)
SELECT salesman_id, date_trunc('month', order_date)::DATE AS month, count(*) AS n_orders,
    coalesce(sum(purch_amt::DECIMAL(28, 8)), 0)::DECIMAL(18, 2) AS amount, rate,
    amount * rate AS commission_due
FROM latest JOIN rates USING (salesman_id)
WHERE order_date IS NOT NULL
GROUP BY salesman_id, month, rate
