SELECT *, returns - departures AS net_flow,
       (departures + returns) / nullif(sum(departures + returns) OVER (), 0) AS traffic_share
FROM (
    SELECT station_name, count(DISTINCT date) AS months,
           coalesce(sum(departure_count), 0)::BIGINT AS departures,
           coalesce(sum(return_count), 0)::BIGINT AS returns
    FROM stored_metrics WHERE station_name <> '' GROUP BY station_name
)
