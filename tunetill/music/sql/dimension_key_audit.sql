WITH ids AS (
    SELECT 'songs' AS dimension, song_id AS id, count(DISTINCT (title, artist_id, year, duration)) AS n
    FROM song_data GROUP BY song_id
    UNION ALL
    SELECT 'artists', artist_id,
        count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude))
    FROM song_data GROUP BY artist_id
    UNION ALL
    SELECT 'users', userid, count(DISTINCT (firstname, lastname, gender, level))
    FROM log_data WHERE page = 'NextSong' GROUP BY userid
)
SELECT dimension, coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (coalesce(id, '') = ''), 0)::BIGINT AS n_without_id,
    count(*) FILTER (id <> '') AS n_ids, count(*) FILTER (id <> '' AND n > 1) AS n_repeated_ids,
    coalesce(max(n) FILTER (id <> ''), 0) AS max_rows_per_id
FROM (SELECT unnest(['songs', 'artists', 'users']) AS dimension) LEFT JOIN ids USING (dimension)
GROUP BY dimension
