SELECT * EXCLUDE (shard, file_date) FROM song_data
