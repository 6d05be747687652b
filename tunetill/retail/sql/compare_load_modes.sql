SELECT CASE WHEN file_date < DATE '2025-01-01' THEN 'if_absent' ELSE 'replace' END AS mode,
    file_date, count(*) AS n_rows,
    coalesce(sum(purch_amt::DECIMAL(28, 8)), 0)::DECIMAL(18, 2) AS amount
FROM retail_orders
GROUP BY ALL
