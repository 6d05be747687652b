WITH RECURSIVE steps AS (
    SELECT [artist, song] AS src,
        lead([artist, song]) OVER (PARTITION BY userid, sessionid ORDER BY ts, artist, song) AS dst
    FROM (SELECT DISTINCT userid, sessionid, ts, artist, song FROM log_data WHERE page = 'NextSong')
    WHERE COLUMNS(*) IS NOT NULL
), transitions AS (
    SELECT src, dst, count(*) AS n FROM steps WHERE dst IS NOT NULL GROUP BY src, dst
), queues(queue, n) AS (
    SELECT DISTINCT [src], 0::BIGINT FROM transitions
    UNION ALL
    SELECT list_append(queue, dst), transitions.n
    FROM queues JOIN transitions ON src = queue[-1]
    WHERE len(queue) <= 5 AND NOT list_contains(queue, dst)
    QUALIFY row_number() OVER (PARTITION BY queue ORDER BY transitions.n DESC, dst) = 1
)
SELECT queue[1][1] AS seed_artist, queue[1][2] AS seed_song, len(queue)::INT - 1 AS position,
    queue[-1][1] AS artist, queue[-1][2] AS song, n AS n_transitions
FROM queues
WHERE len(queue) > 1
