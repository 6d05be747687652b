WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS n_sessions
    FROM (SELECT DISTINCT userid, sessionid, artist FROM log_data WHERE page = 'NextSong')
    WHERE COLUMNS(*) IS NOT NULL
), pairs AS (
    SELECT a.artist, b.artist AS related_artist, count(*) AS n_shared,
        count(*) / (a.n_sessions + b.n_sessions - count(*)) AS jaccard
    FROM heard a JOIN heard b USING (userid, sessionid)
    WHERE a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.n_sessions, b.n_sessions
    HAVING count(*) >= 3
)
SELECT artist,
    row_number() OVER (PARTITION BY artist ORDER BY jaccard DESC, related_artist)::INT AS rank,
    related_artist, n_shared, jaccard
FROM pairs
QUALIFY rank <= 10
