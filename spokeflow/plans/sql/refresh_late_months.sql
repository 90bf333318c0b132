-- with: reported_in_table, trips
SELECT period, coalesce(nullif(name, ''), 'unknown') AS station_name,
       sum(departs)::BIGINT AS departure_count, sum(1 - departs)::BIGINT AS return_count,
       sum(departs) FILTER (received_at < '2024-07-01')::BIGINT AS first_departure_count,
       sum(1 - departs) FILTER (received_at < '2024-07-01')::BIGINT AS first_return_count,
       max(max(received_at)) OVER (PARTITION BY period) >= '2024-07-01' AS republished
FROM (
    SELECT period, received_at, departure_name AS name, 1 AS departs FROM trips
    UNION ALL SELECT period, received_at, return_name, 0 FROM trips
)
GROUP BY period, station_name
