WITH step_1 AS (
    SELECT userid, min(ts) AS t1 FROM log_data
    WHERE page = 'NextSong' AND level = 'free' AND ts IS NOT NULL AND userid <> '' GROUP BY userid
), step_2 AS (
    SELECT userid, min(ts) AS t2 FROM log_data JOIN step_1 USING (userid)
    WHERE page = 'Plans' AND ts > t1 GROUP BY userid
), step_3 AS (
    SELECT userid, min(ts) AS t3 FROM log_data JOIN step_2 USING (userid)
    WHERE page = 'Subscribe' AND ts > t2 GROUP BY userid
), step_4 AS (
    SELECT userid, min(ts) AS t4 FROM log_data JOIN step_3 USING (userid)
    WHERE page = 'NextSong' AND level = 'paid' AND ts > t3 GROUP BY userid
)
SELECT date_trunc('week', epoch_ms(t1))::DATE AS cohort_week, count(t1) AS n_free,
    count(t2) AS n_saw_plans, count(t3) AS n_subscribed, count(t4) AS n_played_paid
FROM step_1
LEFT JOIN step_2 USING (userid) LEFT JOIN step_3 USING (userid) LEFT JOIN step_4 USING (userid)
GROUP BY ALL
