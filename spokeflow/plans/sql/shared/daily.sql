daily AS (
    SELECT date, count(*) AS trips,
           avg(distance) FILTER (isfinite(distance)) AS avg_distance,
           avg(duration) FILTER (isfinite(duration)) AS avg_duration,
           avg(speed) FILTER (isfinite(speed)) AS avg_speed,
           avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature
    FROM trips GROUP BY date
)
