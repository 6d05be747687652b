WITH listens AS (
    SELECT DISTINCT ts, userid, sessionid, level, song, length, artist_id
    FROM log_data
    JOIN song_data ON artist = artist_name AND song = title AND length = duration
    WHERE page = 'NextSong' AND ts IS NOT NULL AND artist_id IS NOT NULL
), monthly AS (
    SELECT artist_id, date_trunc('month', epoch_ms(ts))::DATE AS month, count(*) AS n_plays,
        count(*) FILTER (level = 'paid') AS n_paid_plays,
        count(DISTINCT nullif(userid, '')) AS n_listeners, sum(length) AS seconds
    FROM listens GROUP BY ALL
)
SELECT *, n_paid_plays / nullif(sum(n_paid_plays) OVER (PARTITION BY month), 0) AS paid_share
FROM monthly
