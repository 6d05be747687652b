WITH parsed AS (
    SELECT *, split_part(path, '/', 2) AS feed,
        CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN line END AS doc
    FROM json_lines
    WHERE path LIKE 'source/%.json' AND line <> ''
), declared(feed, numbers) AS (
    VALUES ('song-data', ['year', 'duration', 'artist_latitude', 'artist_longitude']),
        ('log-data', ['ts', 'length', 'sessionId'])
), checked AS (
    SELECT parsed.*,
        list_filter(numbers, lambda name: CASE
            WHEN coalesce(json_type(doc, name), 'NULL') = 'NULL' THEN false
            WHEN name IN ('year', 'ts', 'sessionId') THEN json_type(doc, name) NOT LIKE '%BIGINT'
                OR try_cast(json_extract_string(doc, name) AS BIGINT) IS NULL
            ELSE json_type(doc, name) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        END)[1] AS bad_field,
        CASE WHEN doc IS NULL THEN 'malformed' WHEN bad_field NOTNULL THEN 'type' END AS reason
    FROM parsed JOIN declared USING (feed)
)
SELECT path, line_no, line, reason, bad_field FROM checked WHERE reason IS NOT NULL
