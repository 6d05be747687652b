SELECT min([artist, song])[1] AS artist, min([artist, song])[2] AS song,
    count(DISTINCT [artist, song]) AS n_spellings, count(*) AS n_plays,
    min(file_date) AS first_file_date
FROM log_data l
WHERE page = 'NextSong' AND l.artist IS NOT NULL AND l.song IS NOT NULL AND NOT EXISTS (
    FROM song_data WHERE lower(trim(artist_name, ' ')) = lower(trim(l.artist, ' '))
        AND lower(trim(title, ' ')) = lower(trim(l.song, ' '))
)
GROUP BY lower(trim(l.artist, ' ')), lower(trim(l.song, ' '))
