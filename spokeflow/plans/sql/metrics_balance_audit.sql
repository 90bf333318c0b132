-- with: objects, csv, metric_rows
SELECT bucket, object_key, len(body) AS data_rows, coalesce(rejected, 0) AS rejected_rows,
       coalesce(departed, 0)::BIGINT AS departures, coalesce(returned, 0)::BIGINT AS returns,
       coalesce(departed, 0) = coalesce(returned, 0) AS balanced
FROM csv_files
LEFT JOIN (
    SELECT bucket, object_key, count(*) FILTER (bad_departures OR bad_returns) AS rejected,
           sum(departure_count) FILTER (NOT bad_returns) AS departed,
           sum(return_count) FILTER (NOT bad_departures) AS returned
    FROM metric_rows GROUP BY ALL
) USING (bucket, object_key)
WHERE problem IS NULL AND starts_with(object_key, 'metrics/')
