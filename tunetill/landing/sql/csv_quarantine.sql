WITH split AS (
    SELECT *, regexp_extract(path, '([^/]*)\.csv$', 1) AS feed,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS f
    FROM csv_lines
    WHERE path LIKE 'source/%.csv' AND line <> ''
), declared(pattern, names) AS (
    VALUES ('customer_(lo|ny)', ['customer_id', 'cust_name', 'city', 'grade', 'salesman_id']),
        ('salesman_(lo|ny)', ['salesman_id', 'name', 'city', 'commission']),
        ('orders', ['order_id', 'purch_amt', 'order_date', 'customer_id', 'salesman_id'])
), checked AS (
    SELECT split.*, len(f) IS DISTINCT FROM len(names) AS misshapen,
        list_filter(names, lambda name, i: NOT misshapen AND f[i] <> '' AND NOT CASE
            WHEN name IN ('cust_name', 'name', 'city') THEN true
            WHEN name IN ('commission', 'purch_amt')
                THEN regexp_full_match(f[i], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            WHEN name = 'order_date'
                THEN regexp_full_match(f[i], '\d{4}-\d\d-\d\d') AND try_cast(f[i] AS DATE) NOTNULL
            ELSE regexp_full_match(f[i], '[+-]?\d+') AND try_cast(f[i] AS BIGINT) NOTNULL
        END)[1] AS bad_column,
        CASE WHEN misshapen THEN 'shape' WHEN bad_column NOTNULL THEN 'type' END AS reason
    FROM split JOIN declared ON regexp_full_match(feed, pattern)
    WHERE line_no <> 1
)
SELECT path, line_no, line, reason, bad_column FROM checked WHERE reason IS NOT NULL
