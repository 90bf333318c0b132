-- with: reported_in_table, trips
SELECT period, return_name AS station_name, count(*) AS return_count FROM trips GROUP BY ALL
