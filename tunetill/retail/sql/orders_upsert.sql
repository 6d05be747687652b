SELECT *, min(file_date) OVER (PARTITION BY order_id) AS first_file_date
FROM retail_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY file_date DESC, purch_amt DESC NULLS LAST,
        order_date DESC NULLS LAST, customer_id DESC NULLS LAST, salesman_id DESC NULLS LAST
) = 1
