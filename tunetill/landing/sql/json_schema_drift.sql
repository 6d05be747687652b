WITH parsed AS (
    SELECT *, split_part(path, '/', 2) AS feed,
        CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN line END AS doc
    FROM json_lines
    WHERE path LIKE 'source/%.json' AND line <> ''
)
SELECT feed, field,
    CASE json_type(doc, '/' || field)
        WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
        WHEN 'VARCHAR' THEN 'string' ELSE lower(json_type(doc, '/' || field)) END AS json_type,
    count(*) AS n_lines, min(file_date) AS first_date, max(file_date) AS last_date
FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field FROM parsed)
GROUP BY ALL
