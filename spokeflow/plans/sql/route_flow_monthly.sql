-- with: reported_in_table, trips
WITH routes AS (
    SELECT period, departure_name, return_name, count(*) AS trips,
           avg(distance) FILTER (isfinite(distance)) AS avg_distance,
           avg(duration) FILTER (isfinite(duration)) AS avg_duration
    FROM trips WHERE departure_name <> '' AND return_name <> '' GROUP BY ALL
)
SELECT r.period, r.departure_name, r.return_name, r.trips, coalesce(back.trips, 0) AS reverse_trips,
       r.avg_distance, r.avg_duration
FROM routes r
LEFT JOIN routes back ON back.period = r.period
 AND back.departure_name = r.return_name AND back.return_name = r.departure_name
