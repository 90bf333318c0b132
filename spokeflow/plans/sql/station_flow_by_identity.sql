-- with: reported_in_table, trips, flow, identities
SELECT period, coalesce(main_name, station_name) AS station_name,
       sum(departure_count)::BIGINT AS departure_count, sum(return_count)::BIGINT AS return_count,
       count(*) AS names
FROM flow LEFT JOIN (SELECT DISTINCT station_name, main_name FROM identities) USING (station_name)
WHERE station_name <> '' GROUP BY ALL
