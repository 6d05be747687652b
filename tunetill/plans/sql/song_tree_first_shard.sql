SELECT * EXCLUDE (shard, file_date) FROM song_data WHERE shard = 'A/A/A'
