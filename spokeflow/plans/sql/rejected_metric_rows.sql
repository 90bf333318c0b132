-- with: objects, csv, metric_rows
SELECT bucket, object_key, station_name, departure_text, return_text,
       CASE WHEN NOT bad_returns THEN 'departure_count'
            WHEN NOT bad_departures THEN 'return_count' ELSE 'both' END AS reason
FROM metric_rows WHERE bad_departures OR bad_returns
