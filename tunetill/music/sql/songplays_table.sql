SELECT DISTINCT
    ts, year(clock)::INT AS year, month(clock)::INT AS month, userid AS user_id,
    level, song_id, artist_id, sessionid AS session_id, artist_location, useragent AS user_agent
FROM (SELECT *, epoch_ms(ts - ts % 1000) AS clock FROM log_data)
JOIN song_data ON artist = artist_name AND song = title AND length = duration
WHERE page = 'NextSong' AND ts IS NOT NULL
