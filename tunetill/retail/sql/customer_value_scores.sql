WITH customers AS (
    SELECT DISTINCT customer_id FROM (FROM customer_lo UNION ALL FROM customer_ny)
    WHERE customer_id IS NOT NULL
), buyers AS (
    SELECT customer_id, max(order_date) AS last_order_date, count(*) AS n_orders,
        coalesce(sum(purch_amt::DECIMAL(28, 8)), 0)::DECIMAL(18, 2) AS amount, count(*) OVER () AS n
    FROM customers JOIN retail_orders USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY customer_id
), scored AS (
    SELECT *, ceil(5 * count(*) OVER (ORDER BY last_order_date) / n)::INT AS recency_score,
        ceil(5 * count(*) OVER (ORDER BY n_orders) / n)::INT AS frequency_score,
        ceil(5 * count(*) OVER (ORDER BY amount) / n)::INT AS spend_score
    FROM buyers
)
SELECT customer_id, last_order_date, coalesce(n_orders, 0) AS n_orders,
    coalesce(amount, 0) AS amount, recency_score, frequency_score, spend_score
FROM customers LEFT JOIN scored USING (customer_id)
