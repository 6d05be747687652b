WITH dated AS (
    SELECT order_date, purch_amt, c.file_date IS NOT NULL AS known, grade, city
    FROM (SELECT *, row_number() OVER () AS row_no FROM retail_orders WHERE order_date NOTNULL) o
    LEFT JOIN customer_snapshots c ON c.customer_id = o.customer_id AND c.file_date <= order_date
    QUALIFY row_number() OVER (
        PARTITION BY row_no ORDER BY c.file_date DESC, cust_name DESC NULLS LAST,
            city DESC NULLS LAST, grade DESC NULLS LAST
    ) = 1
)
SELECT date_trunc('month', order_date)::DATE AS month, known, grade, city, count(*) AS n_orders,
    coalesce(sum(purch_amt::DECIMAL(28, 8)), 0)::DECIMAL(18, 2) AS amount
FROM dated
GROUP BY ALL
