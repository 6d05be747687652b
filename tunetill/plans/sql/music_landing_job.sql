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
), song_data AS (
    SELECT unnest(json_transform(doc, '{"song_id": "VARCHAR", "title": "VARCHAR",
        "artist_id": "VARCHAR", "duration": "DOUBLE", "artist_name": "VARCHAR",
        "artist_location": "VARCHAR"}'))
    FROM checked WHERE reason IS NULL AND regexp_full_match(path, 'source/song-data(/[^/]+){4}')
), log_data AS (
    SELECT unnest(json_transform(doc, '{"ts": "BIGINT", "page": "VARCHAR", "userId": "VARCHAR",
        "level": "VARCHAR", "artist": "VARCHAR", "song": "VARCHAR", "length": "DOUBLE",
        "sessionId": "BIGINT", "userAgent": "VARCHAR"}'))
    FROM checked WHERE reason IS NULL AND regexp_full_match(path, 'source/log-data/[^/]+')
)
SELECT DISTINCT
    ts, year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month, userid AS user_id,
    level, song_id, artist_id, sessionid AS session_id, artist_location, useragent AS user_agent
FROM log_data
JOIN song_data ON artist = artist_name AND song = title AND length = duration
WHERE page = 'NextSong' AND ts IS NOT NULL
