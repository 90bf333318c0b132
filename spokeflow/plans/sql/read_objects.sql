-- with: objects, csv, metric_rows
SELECT bucket, object_key, period, station_name, departure_count, return_count FROM metric_rows
