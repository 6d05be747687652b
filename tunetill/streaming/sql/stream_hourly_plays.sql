SELECT date_trunc('hour', epoch_ms(ts)) AT TIME ZONE 'UTC' AS hour_start, level,
    count(*) AS n_plays, coalesce(sum(length), 0) AS seconds
FROM (
    SELECT DISTINCT * EXCLUDE (file_date) FROM log_data
    WHERE page = 'NextSong' AND file_date - epoch_ms(ts)::DATE BETWEEN 0 AND 3
)
GROUP BY ALL
