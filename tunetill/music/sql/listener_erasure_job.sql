WITH fact AS (
    SELECT DISTINCT
        ts, year(clock)::INT AS year, month(clock)::INT AS month, userid AS user_id,
        level, song_id, artist_id, sessionid AS session_id, artist_location, useragent AS user_agent
    FROM (SELECT *, epoch_ms(ts - ts % 1000) AS clock FROM log_data)
    JOIN song_data ON artist = artist_name AND song = title AND length = duration
    WHERE page = 'NextSong' AND ts IS NOT NULL
), dormant AS (
    SELECT userid AS erased FROM log_data WHERE userid <> '' GROUP BY userid
    HAVING count(*) FILTER (ts >= epoch_ms(TIMESTAMP '2025-01-01')) = 0
)
SELECT fact.* REPLACE (
    CASE WHEN erased IS NULL THEN user_id END AS user_id,
    CASE WHEN erased IS NULL THEN session_id END AS session_id,
    CASE WHEN erased IS NULL THEN user_agent END AS user_agent
)
FROM fact LEFT JOIN dormant ON user_id = erased
