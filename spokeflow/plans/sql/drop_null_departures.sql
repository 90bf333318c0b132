-- with: reported_in_table, trips
SELECT period, departed_at AS departure, return_time, departure_id, departure_name, return_id,
       return_name, distance, duration, speed, temperature
FROM trips
