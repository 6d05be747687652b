WITH placed AS (
    SELECT *, abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180 AS on_earth
    FROM log_data
    JOIN song_data ON artist = artist_name AND song = title AND length = duration
    WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT CASE WHEN on_earth THEN (floor(artist_latitude / 5) * 5)::INT END AS lat_cell,
    CASE WHEN on_earth THEN (floor(artist_longitude / 5) * 5)::INT END AS lon_cell,
    count(DISTINCT (ts, userid, sessionid, artist, song)) AS n_plays,
    count(DISTINCT artist_id) AS n_artists, count(DISTINCT nullif(userid, '')) AS n_listeners
FROM placed
GROUP BY ALL
