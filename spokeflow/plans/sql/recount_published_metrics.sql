-- with: objects, csv, metric_rows
WITH pairs AS (
    SELECT bucket, object_key, 'metrics/metrics_' || object_key[5:] AS metrics_key FROM csv_files
    WHERE problem IS NULL AND regexp_full_match(object_key, 'raw/[^/]*\.csv')
      AND list_has_all(header, ['departure_name', 'return_name'])
),
recounted AS (
    SELECT bucket, metrics_key, coalesce(field[role], 'unknown') AS station_name,
           count(*) FILTER (role = 'departure_name') AS departures, count(*) FILTER (role = 'return_name') AS arrivals
    FROM (SELECT *, unnest(['departure_name', 'return_name']) AS role FROM csv_rows JOIN pairs USING (bucket, object_key))
    GROUP BY ALL
),
published AS (
    SELECT bucket, metrics_key, station_name, departure_count AS published_departures, return_count AS published_returns
    FROM (SELECT *, object_key AS metrics_key FROM file_items) SEMI JOIN pairs USING (bucket, metrics_key)
)
SELECT bucket, metrics_key, station_name, coalesce(departures, 0) AS departure_count,
       coalesce(arrivals, 0) AS return_count, published_departures, published_returns,
       bool_or(departure_count IS DISTINCT FROM published_departures OR return_count IS DISTINCT FROM published_returns)
           OVER (PARTITION BY bucket, metrics_key) AS republished
FROM recounted FULL JOIN published USING (bucket, metrics_key, station_name)
