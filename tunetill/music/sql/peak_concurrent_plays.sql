WITH plays AS (
    SELECT ts, ts + 1000 * ceil(length)::BIGINT AS end_ts
    FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM log_data)
    WHERE page = 'NextSong' AND ts IS NOT NULL AND length > 0 AND length <= 86400
), changes AS (
    SELECT ts AS instant, 1 AS change FROM plays
    UNION ALL SELECT end_ts, -1 FROM plays
    UNION ALL SELECT epoch_ms(epoch_ms(end_ts)::DATE), 0 FROM plays
), swept AS (
    SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS running
    FROM changes GROUP BY instant
)
SELECT epoch_ms(instant)::DATE AS day, running::BIGINT AS peak, instant AS peak_ts
FROM swept
WHERE running > 0
QUALIFY row_number() OVER (PARTITION BY day ORDER BY running DESC, instant) = 1
