SELECT artist, song, length, ts, userid, sessionid, song_id, artist_id
FROM log_data
JOIN (SELECT DISTINCT artist_name, title, duration, song_id, artist_id FROM song_data)
    ON artist = artist_name AND song = title AND length = duration
WHERE page = 'NextSong'
