-- with: reported_in_table, trips
SELECT station_name, moved_at::DATE AS date,
       count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS returns,
       greatest(-min(balance), 0)::BIGINT AS bikes_needed,
       greatest(max(balance), 0)::BIGINT AS docks_needed
FROM (
    SELECT *, sum(change) OVER (PARTITION BY station_name, moved_at::DATE ORDER BY moved_at) AS balance
    FROM (
        SELECT departure_name AS station_name, departed_at AS moved_at, -1 AS change FROM trips
        UNION ALL SELECT return_name, returned_at, 1 FROM trips
    )
    WHERE station_name <> '' AND moved_at IS NOT NULL
)
GROUP BY ALL
