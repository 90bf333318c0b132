-- with: waiting_files, csv, reported_in_files
WITH used AS (
    SELECT * FROM reported
    WHERE file_name LIKE '%.csv' AND list_has_all(header, ['departure_name', 'return_name'])
)
SELECT bucket, 'metrics/metrics_' || file_name AS object_key, station_name,
       coalesce(d.n, 0) AS departure_count, coalesce(r.n, 0) AS return_count
FROM (SELECT bucket, file_name, departure_name AS station_name, count(*) AS n FROM used GROUP BY ALL) d
FULL JOIN (SELECT bucket, file_name, return_name AS station_name, count(*) AS n FROM used GROUP BY ALL) r
USING (bucket, file_name, station_name)
