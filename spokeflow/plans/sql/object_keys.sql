SELECT bucket, file_name, 'raw/' || file_name AS raw_key,
       'metrics/metrics_' || file_name AS metrics_key
FROM month_files WHERE file_name LIKE '%.csv'
