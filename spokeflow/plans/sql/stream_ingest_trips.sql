-- with: exports, csv, reported_in_files, trips
SELECT file_path, period, count(*) AS trips,
       min(departed_at) AS first_departure, max(departed_at) AS last_departure
FROM trips GROUP BY ALL
