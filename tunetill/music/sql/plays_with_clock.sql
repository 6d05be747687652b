SELECT userid, sessionid, ts,
    strftime(clock, '%Y-%m-%d %H:%M:%S') AS start_time, year(clock)::INT AS year,
    month(clock)::INT AS month, week(clock)::INT AS week, dayofweek(clock)::INT + 1 AS weekday,
    day(clock)::INT AS day, hour(clock)::INT AS hour
FROM (SELECT *, epoch_ms(ts - ts % 1000) AS clock FROM log_data WHERE page = 'NextSong')
