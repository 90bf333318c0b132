-- with: dashboard_files, csv, daily_series
SELECT file_path, date, year(date)::INT AS year, day(date)::INT AS day_of_month,
       avg_distance, avg_duration, avg_speed, avg_temperature
FROM daily_series
