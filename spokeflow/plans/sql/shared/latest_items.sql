latest_items AS (
    SELECT * EXCLUDE (modified_at) FROM file_items
    QUALIFY row_number() OVER (
        PARTITION BY date, metric_type ORDER BY modified_at DESC, bucket DESC, object_key DESC) = 1
)
