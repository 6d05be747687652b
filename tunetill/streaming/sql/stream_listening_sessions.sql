WITH plays AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS pause
    FROM (
        SELECT DISTINCT userid, ts, artist, song FROM log_data
        WHERE page = 'NextSong' AND userid <> '' AND file_date - epoch_ms(ts)::DATE BETWEEN 0 AND 3
    )
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY userid ORDER BY ts) AS number
    FROM plays
)
SELECT userid AS user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_plays
FROM numbered
GROUP BY userid, number
