-- with: objects, csv
WITH ends AS (
    SELECT bucket, modified_at, replace(split_part(object_key, '/', -1), '.csv', '') AS date,
           unnest([field['departure_name'], field['return_name']]) AS name, unnest([1, 0]) AS departs
    FROM csv_rows
    JOIN (
        SELECT bucket, min(object_key) AS object_key FROM bucket_objects
        WHERE object_key LIKE 'raw%.csv' GROUP BY bucket
    ) USING (bucket, object_key)
    WHERE list_has_all(header, ['departure_name', 'return_name'])
),
loaded AS (
    SELECT bucket, modified_at, date, coalesce(name, 'unknown') AS station_name,
           'STATION_STATS_' || coalesce(name, 'unknown') AS metric_type,
           sum(departs)::BIGINT AS departure_count, sum(1 - departs)::BIGINT AS return_count
    FROM ends GROUP BY ALL
)
SELECT date, metric_type, station_name, departure_count, return_count
FROM (SELECT * FROM loaded UNION ALL BY NAME SELECT * FROM stored_metrics)
QUALIFY row_number() OVER (
    PARTITION BY date, metric_type ORDER BY modified_at DESC NULLS LAST, bucket DESC) = 1
