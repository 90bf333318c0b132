-- with: objects_and_uploads, csv, reported_in_files
SELECT bucket, object_key, departure, departure_name, return_name
FROM reported
JOIN (
    SELECT bucket, object_key, max(is_upload) AS is_upload FROM csv_files
    WHERE problem IS NULL GROUP BY ALL
) USING (bucket, object_key, is_upload)
WHERE object_key LIKE 'raw/%.csv'
