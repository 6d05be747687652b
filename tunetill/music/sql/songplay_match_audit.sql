WITH judged AS (
    SELECT file_date, CASE
        WHEN ts IS NULL OR artist IS NULL OR song IS NULL OR length IS NULL THEN 'incomplete'
        WHEN EXISTS (FROM song_data WHERE artist_name = artist AND title = song
            AND duration = length AND shard = 'A/A/A') THEN 'matched'
        WHEN EXISTS (FROM song_data WHERE artist_name = artist AND title = song
            AND duration = length) THEN 'other_shard'
        WHEN EXISTS (FROM song_data WHERE artist_name = artist AND title = song)
            THEN 'length_differs'
        WHEN EXISTS (FROM song_data WHERE lower(trim(artist_name, ' ')) = lower(trim(artist, ' '))
            AND lower(trim(title, ' ')) = lower(trim(song, ' '))) THEN 'text_differs'
        ELSE 'unknown_song' END AS outcome
    FROM log_data WHERE page = 'NextSong'
)
SELECT file_date, outcome, count(*) AS n_plays,
    count(*) / sum(count(*)) OVER (PARTITION BY file_date) AS share
FROM judged
GROUP BY file_date, outcome
