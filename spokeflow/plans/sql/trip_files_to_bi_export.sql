-- with: exports, csv, reported_in_files, trips, flow
SELECT period, coalesce(station_name, 'unknown') AS station_name,
       sum(departure_count)::BIGINT AS departure_count, sum(return_count)::BIGINT AS return_count
FROM flow GROUP BY ALL
