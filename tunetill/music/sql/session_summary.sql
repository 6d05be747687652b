SELECT userid AS user_id, sessionid AS session_id, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS n_plays,
    count(DISTINCT artist) FILTER (page = 'NextSong') AS n_artists,
    first(page ORDER BY ts, page) FILTER (page IS NOT NULL) AS entry_page,
    last(page ORDER BY ts, page) FILTER (page IS NOT NULL) AS exit_page
FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM log_data)
WHERE ts IS NOT NULL AND userid IS NOT NULL AND sessionid IS NOT NULL
GROUP BY userid, sessionid
