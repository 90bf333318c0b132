-- with: dashboard_files, csv, daily_series
SELECT day(date)::INT AS day_of_month, sum(avg_temperature) AS sum_avg_temperature,
       sum(avg_speed) AS sum_avg_speed
FROM daily_series GROUP BY ALL
