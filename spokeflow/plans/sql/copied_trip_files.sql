-- with: exports, csv, reported_in_files, trips, extra_columns
SELECT file_path, count(*) AS trips, count(*) FILTER (file_path <> oldest) AS already_held,
       bool_and(file_path <> oldest) AS is_copy
FROM (
    SELECT file_path, first(file_path) OVER (
        PARTITION BY departed_at, return_time, departure_id, departure_name, return_id, return_name,
                     distance, duration, speed, temperature, extra
        ORDER BY modified_at, file_path) AS oldest
    FROM whole_rows WHERE departed_at IS NOT NULL
)
GROUP BY ALL
