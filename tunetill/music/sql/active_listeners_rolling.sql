WITH active AS (
    SELECT DISTINCT userid, epoch_ms(ts)::DATE AS seen,
        min(epoch_ms(ts)::DATE) OVER (PARTITION BY userid) AS first_seen
    FROM log_data WHERE page = 'NextSong' AND ts IS NOT NULL AND userid <> ''
)
SELECT day, count(DISTINCT userid) FILTER (seen = day) AS listeners_1d,
    count(DISTINCT userid) FILTER (seen > day - 7) AS listeners_7d,
    count(DISTINCT userid) AS listeners_28d,
    count(DISTINCT userid) FILTER (first_seen = day) AS new_listeners
FROM (SELECT DISTINCT seen AS day FROM active) JOIN active ON seen BETWEEN day - 27 AND day
GROUP BY day
