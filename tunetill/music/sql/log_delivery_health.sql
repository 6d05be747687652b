WITH numbered AS (
    SELECT *, file_date - epoch_ms(ts)::DATE AS lag, row_number() OVER (
        PARTITION BY ts, page, userid, firstname, lastname, gender, level, artist, song, length,
            sessionid, useragent
        ORDER BY file_date
    ) AS copy_no
    FROM log_data
)
SELECT file_date, count(*) AS n_rows, count(*) FILTER (copy_no = 1) AS n_new,
    count(*) FILTER (copy_no > 1) AS n_resent, count(*) FILTER (lag > 0) AS n_late,
    max(lag)::INT AS max_lag_days, count(*) FILTER (ts IS NULL) AS n_without_ts,
    count(*) FILTER (coalesce(userid, '') = '') AS n_without_user
FROM numbered
GROUP BY file_date
