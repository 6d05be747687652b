WITH split AS (
    SELECT *, regexp_extract(path, '([^/]*)\.csv$', 1) AS feed,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS f
    FROM csv_lines
    WHERE path LIKE 'source/%.csv' AND (line_no = 1 OR line <> '')
        AND feed IN ('customer_lo', 'customer_ny', 'salesman_lo', 'salesman_ny', 'orders')
), files AS (
    SELECT path, feed, any_value(f) FILTER (line_no = 1) AS header,
        coalesce(count(f) = count(*) AND min(len(f)) = max(len(f))
            AND list_unique(header) = len(header), false) AS ok
    FROM split GROUP BY path, feed
), cells AS (
    SELECT *, [
        CASE WHEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) NOTNULL THEN 'bigint' END,
        CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'double' END,
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) NOTNULL THEN 'date' END,
        CASE WHEN lower(text) IN ('true', 'false') THEN 'boolean' END, 'string'] AS fits
    FROM (SELECT path, generate_subscripts(f, 1) AS place, unnest(f) AS text FROM split WHERE line_no > 1)
    WHERE text NOTNULL
), founders AS (
    SELECT feed, path, len(header) AS width, generate_subscripts(header, 1) AS place, unnest(header) AS name
    FROM (FROM files WHERE ok QUALIFY path = min(path) OVER (PARTITION BY feed))
), declared AS (
    SELECT feed, path AS founder, width, place, name,
        CASE WHEN count(text) = 0 THEN 'string' WHEN count(fits[1]) = count(text) THEN 'bigint'
            WHEN count(fits[2]) = count(text) THEN 'double' WHEN count(fits[3]) = count(text) THEN 'date'
            WHEN count(fits[4]) = count(text) THEN 'boolean' ELSE 'string' END AS kind
    FROM founders LEFT JOIN cells USING (path, place) GROUP BY feed, path, width, place, name
), counted AS (
    SELECT path, place, name, kind, path = founder AS is_founder,
        width = len(header) AND coalesce(bool_and(list_contains(fits, kind)), true) AS is_fit,
        count(text) AS n_values,
        count(DISTINCT CASE kind WHEN 'bigint' THEN try_cast(text AS BIGINT)::TEXT
            WHEN 'double' THEN (try_cast(text AS DOUBLE) + 0)::TEXT
            WHEN 'boolean' THEN lower(text) ELSE text END) AS n_distinct,
        sum(try_cast(text AS DOUBLE)) FILTER (kind IN ('bigint', 'double')) AS total
    FROM files JOIN declared USING (feed) LEFT JOIN cells USING (path, place)
    WHERE ok GROUP BY path, place, name, kind, founder, width, header
)
SELECT path, feed,
    CASE WHEN NOT ok THEN 'malformed' WHEN is_founder THEN 'created'
        WHEN place NOTNULL THEN 'appended' ELSE 'mismatch' END AS outcome,
    place::INT AS position, name AS column_name, kind AS column_type, n_values, n_distinct, total
FROM files LEFT JOIN (FROM counted QUALIFY bool_and(is_fit) OVER (PARTITION BY path)) USING (path)
