WITH events AS (
    SELECT * EXCLUDE (file_date), min(file_date) AS arrived_on
    FROM log_data WHERE ts IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT epoch_ms(ts)::DATE AS day, (arrived_on - day)::INT AS lag_days, count(*) AS n_events
    FROM events GROUP BY ALL
)
SELECT *, sum(n_events) OVER (PARTITION BY day ORDER BY lag_days)
    / sum(n_events) OVER (PARTITION BY day) AS share_arrived
FROM counts
