-- with: reported_in_table, trips
WITH once AS (SELECT DISTINCT * EXCLUDE (received_at) FROM trips)
SELECT station_name, date_trunc('hour', moved_at) AS hour_start,
       sum(departs)::BIGINT AS departures, sum(1 - departs)::BIGINT AS returns
FROM (
    SELECT departure_name AS station_name, departed_at AS moved_at, 1 AS departs FROM once
    UNION ALL SELECT return_name, returned_at, 0 FROM once
)
WHERE station_name <> '' AND moved_at IS NOT NULL GROUP BY ALL
