WITH fact AS (
    SELECT DISTINCT ts, userid, level, song_id, artist_id, sessionid, artist_location, useragent,
        dayofweek(epoch_ms(ts))::INT + 1 AS weekday, hour(epoch_ms(ts))::INT AS hour
    FROM log_data
    JOIN song_data ON artist = artist_name AND song = title AND length = duration
    WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT grouping(level, weekday, hour)::INT AS rolled_up, level, weekday, hour,
    count(*) AS n_plays, count(DISTINCT nullif(userid, '')) AS n_users
FROM fact
GROUP BY CUBE (level, weekday, hour)
HAVING count(*) > 0
