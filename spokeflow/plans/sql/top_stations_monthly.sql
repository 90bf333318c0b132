-- with: reported_in_table, trips, flow
SELECT period,
       row_number() OVER (
           PARTITION BY period ORDER BY departure_count + return_count DESC, station_name)::INT AS place,
       station_name, departure_count, return_count
FROM flow WHERE station_name <> '' QUALIFY place <= 10
