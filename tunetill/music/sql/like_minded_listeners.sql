WITH tastes AS (
    SELECT *, count(*) OVER (PARTITION BY userid) AS size
    FROM (SELECT DISTINCT userid, artist FROM log_data WHERE page = 'NextSong')
    WHERE artist IS NOT NULL AND userid <> ''
    QUALIFY size >= 5
)
SELECT a.userid AS user_a, b.userid AS user_b, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM tastes a JOIN tastes b ON a.artist = b.artist AND a.userid < b.userid
GROUP BY a.userid, b.userid, a.size, b.size
HAVING jaccard >= 0.4
