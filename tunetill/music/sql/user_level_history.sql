WITH instants AS (
    SELECT userid AS user_id, ts, max(level) AS level
    FROM log_data WHERE ts IS NOT NULL AND level IS NOT NULL AND userid <> ''
    GROUP BY userid, ts
), changes AS (
    FROM instants QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER own)::INT AS period_no, level, ts AS valid_from,
    lead(ts) OVER own AS valid_to
FROM changes
WINDOW own AS (PARTITION BY user_id ORDER BY ts)
