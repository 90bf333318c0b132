-- with: objects, csv, metric_rows
SELECT date, metric_type, station_name, departure_count, return_count
FROM (
    SELECT * FROM file_items
    SEMI JOIN (
        SELECT bucket, min(object_key) AS object_key FROM bucket_objects
        WHERE object_key LIKE 'metrics%.csv' GROUP BY bucket
    ) USING (bucket, object_key)
    UNION ALL BY NAME SELECT * FROM stored_metrics
)
QUALIFY row_number() OVER (
    PARTITION BY date, metric_type ORDER BY modified_at DESC NULLS LAST, bucket DESC) = 1
