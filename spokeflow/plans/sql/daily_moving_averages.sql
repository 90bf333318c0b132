-- with: reported_in_table, trips, daily
SELECT d.date, d.trips, count(*) AS trips_7d,
       avg(distance) FILTER (isfinite(distance)) AS distance_7d,
       avg(duration) FILTER (isfinite(duration)) AS duration_7d,
       avg(speed) FILTER (isfinite(speed)) AS speed_7d,
       avg(temperature) FILTER (isfinite(temperature)) AS temperature_7d
FROM daily d JOIN trips t ON t.date BETWEEN d.date - 6 AND d.date GROUP BY d.date, d.trips
