WITH tracks AS (
    SELECT artist, song, length, count(*) AS n_plays
    FROM log_data
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL
    GROUP BY ALL
)
SELECT tracks.*, song_id, duration
FROM tracks LEFT JOIN song_data
    ON lower(trim(nfc_normalize(artist), ' ')) = lower(trim(nfc_normalize(artist_name), ' '))
    AND lower(trim(nfc_normalize(song), ' ')) = lower(trim(nfc_normalize(title), ' '))
    AND abs(duration - length) <= 2 AND song_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY artist, song, length ORDER BY abs(duration - length), song_id, duration
) = 1
