WITH weeks AS (
    SELECT DISTINCT userid, date_trunc('week', epoch_ms(ts))::DATE AS week
    FROM log_data WHERE page = 'NextSong' AND ts IS NOT NULL AND userid <> ''
), members AS (
    SELECT userid, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY userid
)
SELECT cohort_week, ((week - cohort_week) / 7)::INT AS weeks_since, count(*) AS n_active,
    cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN members USING (userid)
GROUP BY cohort_week, weeks_since, cohort_size
