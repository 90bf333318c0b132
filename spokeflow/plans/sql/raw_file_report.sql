-- with: exports, csv, reported_in_files, trips
SELECT file_path, if(is_export, coalesce(problem, 'loaded'), 'not_listed') AS status,
       if(status = 'loaded', if(is_utf8, 'utf-8', 'latin-1'), NULL) AS encoding,
       if(status = 'loaded', len(body), NULL) AS rows_loaded,
       if(status = 'loaded', coalesce(kept, 0), NULL) AS rows_kept
FROM trip_files
LEFT JOIN csv_files USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS kept FROM trips GROUP BY ALL) USING (file_path)
