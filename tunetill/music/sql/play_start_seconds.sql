SELECT userid, sessionid, ts / 1000 AS start_seconds, length FROM log_data WHERE page = 'NextSong'
