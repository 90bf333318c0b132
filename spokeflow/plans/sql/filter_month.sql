-- with: reported_in_table, trips
SELECT departed_at AS departure, return_time, departure_id, departure_name, return_id, return_name,
       distance, duration, speed, temperature
FROM trips WHERE period = '2024-06'
