WITH split AS (
    SELECT *, regexp_extract(path, '([^/]*)\.csv$', 1) AS feed,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS f
    FROM csv_lines
    WHERE path LIKE 'source/%.csv' AND line <> ''
), cells AS (
    SELECT path, line_no, len(f) AS width, generate_subscripts(f, 1) AS place, unnest(f) AS text
    FROM split
)
SELECT h.path, h.place::INT AS position, h.text AS column_name, count(v.text) AS n_values,
    CASE WHEN count(v.text) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(v.text, '[+-]?\d+')
            AND try_cast(v.text AS INT) NOTNULL) THEN 'int'
        WHEN bool_and(regexp_full_match(v.text, '[+-]?\d+')
            AND try_cast(v.text AS BIGINT) NOTNULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v.text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        WHEN bool_and(regexp_full_match(v.text, '\d{4}-\d\d-\d\d')
            AND try_cast(v.text AS DATE) NOTNULL) THEN 'date'
        WHEN bool_and(lower(v.text) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type
FROM (FROM cells WHERE line_no = 1) h
LEFT JOIN (FROM cells WHERE line_no > 1 AND text <> '') v USING (path, width, place)
GROUP BY h.path, h.place, h.text
