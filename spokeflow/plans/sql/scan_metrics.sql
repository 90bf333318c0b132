SELECT date, metric_type, station_name, departure_count, return_count FROM stored_metrics
