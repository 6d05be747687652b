WITH deliveries AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS number,
        lead(file_date) OVER (ORDER BY file_date) AS next_date
    FROM (SELECT DISTINCT file_date FROM customer_snapshots)
), held AS (
    FROM customer_snapshots JOIN deliveries USING (file_date)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, file_date ORDER BY cust_name DESC NULLS LAST,
            city DESC NULLS LAST, grade DESC NULLS LAST, salesman_id DESC NULLS LAST
    ) = 1
), runs AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY customer_id, cust_name, city, grade, salesman_id ORDER BY file_date
    ) AS run
    FROM held
)
SELECT customer_id, min(file_date) AS valid_from, arg_max_null(next_date, file_date) AS valid_to,
    cust_name, city, grade, salesman_id
FROM runs
GROUP BY customer_id, cust_name, city, grade, salesman_id, run
