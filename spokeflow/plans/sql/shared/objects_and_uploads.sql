files AS (
    SELECT bucket, object_key, content, false AS is_export, false AS is_upload FROM bucket_objects
    UNION ALL
    SELECT bucket, 'raw/' || file_name, content, false, true FROM month_files
    WHERE NOT starts_with(file_name, 'metrics_')
)
