SELECT DISTINCT userid, song_id, artist_id
FROM log_data
JOIN song_data ON artist = artist_name AND song = title AND length = duration
WHERE page = 'NextSong'
