WITH dated AS (
    SELECT *, min(date_trunc('month', order_date)::DATE) OVER (PARTITION BY customer_id)
        AS cohort_month
    FROM retail_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), monthly AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
        count(DISTINCT customer_id) AS n_customers,
        coalesce(sum(purch_amt::DECIMAL(28, 8)), 0)::DECIMAL(18, 2) AS amount
    FROM dated GROUP BY ALL
)
SELECT *, sum(amount) OVER (PARTITION BY cohort_month ORDER BY months_since)::DECIMAL(18, 2)
    AS amount_to_date
FROM monthly
