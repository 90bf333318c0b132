-- with: waiting_files, csv, reported_in_files
SELECT bucket, file_name, departure, return_time, departure_id, departure_name, return_id,
       return_name, distance, duration, speed, temperature
FROM reported WHERE file_name LIKE '%.csv'
