-- with: reported_in_table, trips
SELECT departure_name AS station_name, date AS last_active,
       lead(date) OVER (PARTITION BY departure_name ORDER BY date) AS next_active,
       (next_active - last_active - 1)::INT AS idle_days
FROM (SELECT DISTINCT departure_name, date FROM trips WHERE departure_name <> '')
QUALIFY idle_days >= 7
