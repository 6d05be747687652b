SELECT DISTINCT * EXCLUDE (file_date) FROM log_data
