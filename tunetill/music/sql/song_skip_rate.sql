WITH plays AS (
    SELECT *, lead(ts) OVER (PARTITION BY userid, sessionid ORDER BY ts, artist, song, length) - ts
        AS heard
    FROM (SELECT DISTINCT userid, sessionid, ts, artist, song, length FROM log_data
        WHERE page = 'NextSong')
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT artist, song, count(*) AS n_judged, count(*) FILTER (heard < 500 * length) AS n_skipped,
    n_skipped / n_judged AS skip_rate
FROM plays
WHERE length > 0 AND heard IS NOT NULL
GROUP BY artist, song
