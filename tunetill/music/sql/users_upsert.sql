SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
    min(ts) OVER (PARTITION BY userid) AS first_ts, ts AS last_ts
FROM log_data
WHERE page = 'NextSong' AND ts IS NOT NULL AND userid <> ''
QUALIFY row_number() OVER (
    PARTITION BY userid ORDER BY ts DESC, level DESC NULLS LAST, lastname DESC NULLS LAST,
        firstname DESC NULLS LAST, gender DESC NULLS LAST
) = 1
