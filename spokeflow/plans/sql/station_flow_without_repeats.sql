-- with: reported_in_table, trips
WITH once AS (SELECT * EXCLUDE (received_at), count(*) - 1 AS surplus FROM trips GROUP BY ALL)
SELECT period, coalesce(name, 'unknown') AS station_name,
       sum(departs)::BIGINT AS departure_count, sum(1 - departs)::BIGINT AS return_count,
       sum(departs * surplus)::BIGINT AS departures_removed,
       sum((1 - departs) * surplus)::BIGINT AS returns_removed
FROM (
    SELECT period, departure_name AS name, 1 AS departs, surplus FROM once
    UNION ALL SELECT period, return_name, 0, surplus FROM once
)
GROUP BY ALL
