files AS (
    SELECT *, true AS is_export FROM trip_files
    WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '.%' AND file_path NOT LIKE '%/%'
)
