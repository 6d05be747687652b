SELECT strftime(clock, '%Y-%m-%d %H:%M:%S') AS start_time, count(*) AS n_plays
FROM (SELECT *, epoch_ms(ts - ts % 1000) AS clock FROM log_data WHERE page = 'NextSong')
GROUP BY ALL
