-- with: reported_in_table, trips
SELECT period, departure_name AS station_name, count(*) AS departure_count FROM trips GROUP BY ALL
