WITH cells AS (
    SELECT table_name, generate_subscripts(texts, 1) AS place, unnest(texts) AS text
    FROM (SELECT 'orders' AS table_name, [order_id::TEXT, purch_amt::TEXT, order_date::TEXT,
        customer_id::TEXT, salesman_id::TEXT] AS texts FROM retail_orders)
), detected AS (
    SELECT table_name, place,
        CASE WHEN count(text) = 0 THEN 'string'
            WHEN count_if(regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INT) NOTNULL) = count(text) THEN 'int'
            WHEN count_if(regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) NOTNULL) = count(text)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            WHEN count_if(regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) NOTNULL) = count(text)
                THEN 'date'
            WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS kind
    FROM (SELECT * REPLACE (nullif(text, '') AS text) FROM cells)
    GROUP BY table_name, place
), types AS (
    SELECT table_name, string_agg(kind, ',' ORDER BY place) AS column_types FROM detected GROUP BY ALL
)
SELECT (SELECT column_types FROM types) AS column_types, * EXCLUDE (file_date) FROM retail_orders
