SELECT path,
    CASE WHEN path LIKE '%.csv' THEN regexp_extract(path, '([^/]*)\.csv$', 1)
        ELSE split_part(path, '/', 2) END AS feed,
    count(*) AS n_lines, sum(strlen(line))::BIGINT AS n_bytes
FROM (FROM csv_lines UNION ALL FROM json_lines)
WHERE (path LIKE 'source/%.csv' OR path LIKE 'source/%.json') AND line <> ''
GROUP BY ALL
