WITH versions AS (
    FROM retail_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, file_date ORDER BY purch_amt DESC NULLS LAST,
            order_date DESC NULLS LAST, customer_id DESC NULLS LAST, salesman_id DESC NULLS LAST
    ) = 1
)
SELECT later.order_id, later.file_date, (later.file_date - earlier.file_date)::INT AS days_later,
    earlier.purch_amt AS old_purch_amt, earlier.salesman_id AS old_salesman_id,
    later.purch_amt, later.salesman_id
FROM versions later
ASOF JOIN versions earlier ON later.order_id = earlier.order_id AND later.file_date > earlier.file_date
WHERE later.purch_amt IS DISTINCT FROM earlier.purch_amt
    OR later.salesman_id IS DISTINCT FROM earlier.salesman_id
