WITH on_time AS (
    FROM log_data WHERE userid <> '' AND file_date - epoch_ms(ts)::DATE BETWEEN 0 AND 3
)
SELECT s.userid AS user_id, s.ts AS subscribe_ts, p.ts AS play_ts, artist, song
FROM (SELECT DISTINCT userid, ts FROM on_time WHERE page = 'Subscribe') s
LEFT JOIN (SELECT DISTINCT userid, ts, artist, song FROM on_time WHERE page = 'NextSong') p
    ON p.userid = s.userid AND p.ts BETWEEN s.ts - 3600000 AND s.ts
