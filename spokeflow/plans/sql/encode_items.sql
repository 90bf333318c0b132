SELECT date, metric_type,
       '{' || concat_ws(',',
           '"date":{"S":' || to_json(date) || '}',
           '"metric_type":{"S":' || to_json(metric_type) || '}',
           '"station_name":{"S":' || to_json(station_name) || '}',
           '"departure_count":{"N":"' || departure_count || '"}',
           '"return_count":{"N":"' || return_count || '"}') || '}' AS item
FROM stored_metrics
