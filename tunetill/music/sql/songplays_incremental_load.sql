SELECT
    ts, year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month, userid AS user_id,
    level, song_id, artist_id, sessionid AS session_id, artist_location, useragent AS user_agent,
    min(greatest(log_data.file_date, song_data.file_date)) AS available_date
FROM log_data
JOIN song_data ON artist = artist_name AND song = title AND length = duration
WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY ALL
