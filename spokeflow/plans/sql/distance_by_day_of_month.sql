-- with: dashboard_files, csv, daily_series
SELECT day(date)::INT AS day_of_month, sum(avg_distance) AS sum_avg_distance
FROM daily_series GROUP BY ALL
