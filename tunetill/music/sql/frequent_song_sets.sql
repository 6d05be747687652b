WITH held AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY userid, sessionid) AS basket, song_id
    FROM log_data
    JOIN song_data ON artist = artist_name AND song = title AND length = duration
    WHERE page = 'NextSong' AND userid IS NOT NULL AND sessionid IS NOT NULL AND song_id IS NOT NULL
), pairs AS (
    SELECT basket, a.song_id AS song_1, b.song_id AS song_2
    FROM held a JOIN held b USING (basket) WHERE a.song_id < b.song_id
    QUALIFY count(*) OVER (PARTITION BY song_1, song_2) >= 10
), combinations AS (
    SELECT song_1, song_2, song_id AS song_3 FROM pairs JOIN held USING (basket)
    WHERE song_2 < song_id
    UNION ALL
    SELECT song_1, song_2, NULL FROM pairs
)
SELECT *, count(*) AS n_sessions, count(*) / (SELECT max(basket) FROM held) AS support
FROM combinations
GROUP BY song_1, song_2, song_3
HAVING count(*) >= 10
