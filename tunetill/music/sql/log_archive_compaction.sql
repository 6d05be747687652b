SELECT * EXCLUDE (file_date), min(file_date) AS first_file_date, count(*) AS n_copies,
    year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month
FROM log_data
GROUP BY ALL
