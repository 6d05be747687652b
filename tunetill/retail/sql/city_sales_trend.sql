WITH sales AS (
    SELECT city, order_date AS day, purch_amt
    FROM retail_orders
    JOIN (
        SELECT salesman_id, min(city) AS city
        FROM (FROM salesman_lo UNION ALL FROM salesman_ny) GROUP BY salesman_id
    ) USING (salesman_id)
    WHERE city IS NOT NULL AND order_date IS NOT NULL
), calendar AS (
    SELECT city, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM sales GROUP BY city
), daily AS (
    SELECT city, day, count(sales.day) AS n_orders,
        coalesce(sum(purch_amt::DECIMAL(28, 8)), 0)::DECIMAL(18, 2) AS amount
    FROM calendar LEFT JOIN sales USING (city, day)
    GROUP BY ALL
)
SELECT *,
    sum(amount) OVER (PARTITION BY city ORDER BY day ROWS 6 PRECEDING)::DECIMAL(18, 2) AS amount_7d,
    sum(amount) OVER (PARTITION BY city ORDER BY day)::DECIMAL(18, 2) AS amount_to_date
FROM daily
