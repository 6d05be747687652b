WITH folders AS (
    SELECT file_date AS run_date, regexp_replace(path, '/[^/]*$', '') AS folder,
        count(DISTINCT path) AS n_files, count(*) FILTER (line_no > 1 AND line <> '') AS n_lines
    FROM csv_lines
    WHERE regexp_full_match(path, 'source/(.*/)?((customer|salesman)_(lo|ny)|orders)\.csv')
    GROUP BY ALL
), markers AS (
    SELECT try_cast(regexp_extract(path, '^source/dummy_(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE)
        AS run_date, arrived_at AS marker_at
    FROM arrival_markers WHERE run_date IS NOT NULL
)
SELECT run_date, marker_at, count(folder) AS n_folders,
    count(*) FILTER (n_files < 5) AS n_incomplete, coalesce(sum(n_lines), 0)::BIGINT AS n_data_lines,
    marker_at IS NOT NULL AND n_folders > 0 AND n_incomplete = 0 AS ready
FROM folders FULL JOIN markers USING (run_date)
GROUP BY run_date, marker_at
