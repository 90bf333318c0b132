-- with: puts
SELECT date, metric_type, station_name, departure_count, return_count
FROM (SELECT * FROM good_puts UNION ALL BY NAME SELECT * FROM stored_metrics)
QUALIFY row_number() OVER (
    PARTITION BY date, metric_type ORDER BY sent_at DESC NULLS LAST, put_id DESC) = 1
