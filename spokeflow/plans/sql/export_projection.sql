SELECT date AS period, station_name, coalesce(departure_count, 0) AS departure_count,
       coalesce(return_count, 0) AS return_count
FROM stored_metrics WHERE station_name <> ''
