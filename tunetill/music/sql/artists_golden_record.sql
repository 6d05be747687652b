WITH records AS (
    SELECT DISTINCT * EXCLUDE (shard, file_date) FROM song_data WHERE artist_id IS NOT NULL
), names AS (
    SELECT artist_id, artist_name FROM records WHERE artist_name <> ''
    GROUP BY artist_id, artist_name
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
), locations AS (
    SELECT artist_id, artist_location FROM records WHERE artist_location <> ''
    GROUP BY artist_id, artist_location
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_location) = 1
), points AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM records JOIN locations USING (artist_id, artist_location)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY artist_id, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, latitude, longitude) = 1
)
SELECT artist_id, artist_name AS name, artist_location AS location, latitude, longitude, n_songs
FROM (SELECT artist_id, count(DISTINCT song_id) AS n_songs FROM records GROUP BY artist_id)
LEFT JOIN names USING (artist_id)
LEFT JOIN locations USING (artist_id)
LEFT JOIN points USING (artist_id)
