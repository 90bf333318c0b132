-- with: reported_in_table, trips, daily
SELECT day(date)::INT AS day_of_month, count(*) AS days, sum(avg_distance) AS sum_avg_distance,
       sum(avg_speed) AS sum_avg_speed, sum(avg_temperature) AS sum_avg_temperature
FROM daily GROUP BY ALL
