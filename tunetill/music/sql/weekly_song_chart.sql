WITH listens AS (
    SELECT DISTINCT ts, userid, sessionid, song_id,
        date_trunc('week', epoch_ms(ts))::DATE AS week_start
    FROM log_data
    JOIN song_data ON artist = artist_name AND song = title AND length = duration
    WHERE page = 'NextSong' AND ts IS NOT NULL AND song_id IS NOT NULL
), ranked AS (
    SELECT week_start,
        row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song_id)::INT AS rank,
        song_id, count(*) AS n_plays, count(DISTINCT nullif(userid, '')) AS n_listeners
    FROM listens GROUP BY week_start, song_id
)
SELECT chart.*, earlier.rank AS previous_rank
FROM ranked chart
LEFT JOIN ranked earlier
    ON earlier.song_id = chart.song_id AND earlier.week_start = chart.week_start - 7
WHERE chart.rank <= 50
