-- with: reported_in_table, trips
WITH returned AS (SELECT * FROM trips WHERE returned_at IS NOT NULL AND return_name <> '')
SELECT period, return_name AS station_name,
       sum(early)::BIGINT AS by_departure_month, sum(1 - early)::BIGINT AS by_return_month
FROM (
    SELECT period, return_name, 1 AS early FROM returned
    UNION ALL SELECT strftime(returned_at, '%Y-%m'), return_name, 0 FROM returned
)
GROUP BY ALL HAVING by_departure_month <> by_return_month
