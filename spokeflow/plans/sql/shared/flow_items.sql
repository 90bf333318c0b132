flow_items AS (
    SELECT period AS date, 'STATION_STATS_' || coalesce(station_name, 'unknown') AS metric_type,
           coalesce(station_name, 'unknown') AS station_name,
           sum(departure_count)::BIGINT AS departure_count, sum(return_count)::BIGINT AS return_count
    FROM flow GROUP BY ALL
)
