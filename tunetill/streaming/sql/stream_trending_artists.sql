WITH heard AS (
    SELECT artist, userid,
        time_bucket(INTERVAL 6 HOUR, epoch_ms(ts)) - to_hours(unnest([0, 6, 12, 18])) AS opens
    FROM log_data
    WHERE page = 'NextSong' AND artist IS NOT NULL AND userid <> ''
        AND file_date - epoch_ms(ts)::DATE BETWEEN 0 AND 3
)
SELECT opens AT TIME ZONE 'UTC' AS window_start,
    row_number() OVER (PARTITION BY opens ORDER BY count(DISTINCT userid) DESC, artist)::INT AS rank,
    artist, count(DISTINCT userid) AS n_listeners
FROM heard
GROUP BY opens, artist
QUALIFY rank <= 10
