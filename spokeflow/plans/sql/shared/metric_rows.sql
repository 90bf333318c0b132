-- The rows of the metrics zone, and the items that each file makes of them.
metric_rows AS (
    SELECT bucket, object_key, modified_at,
           replace(replace(split_part(object_key, '/', -1), 'metrics_', ''), '.csv', '') AS period,
           field['station_name'] AS station_name,
           field['departure_count'] AS departure_text, field['return_count'] AS return_text,
           try_cast(regexp_extract(departure_text, '^-?\d{1,15}$') AS BIGINT) AS departure_count,
           try_cast(regexp_extract(return_text, '^-?\d{1,15}$') AS BIGINT) AS return_count,
           list_contains(header, 'departure_count') AND departure_count IS NULL AS bad_departures,
           list_contains(header, 'return_count') AND return_count IS NULL AS bad_returns
    FROM csv_rows WHERE starts_with(object_key, 'metrics/')
),
file_items AS (
    SELECT period AS date, 'STATION_STATS_' || coalesce(station_name, 'unknown') AS metric_type,
           coalesce(station_name, 'unknown') AS station_name,
           coalesce(sum(departure_count), 0)::BIGINT AS departure_count,
           coalesce(sum(return_count), 0)::BIGINT AS return_count, modified_at, bucket, object_key
    FROM metric_rows WHERE NOT (bad_departures OR bad_returns) GROUP BY ALL
)
