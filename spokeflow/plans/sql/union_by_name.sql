-- with: exports, csv, reported_in_files, trips, extra_columns
SELECT file_path, departure, return_time, departure_id, departure_name, return_id, return_name,
       distance, duration, speed, temperature, extra
FROM whole_rows
