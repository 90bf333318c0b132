-- with: reported_in_table, trips, flow
SELECT count(*) AS rows_loaded, count(*) - count(departed_at) AS rows_dropped,
       count(DISTINCT period) AS months,
       (SELECT count(DISTINCT station_name) FROM flow) AS stations,
       (SELECT count(*) FROM stored_metrics WHERE station_name <> '') AS rows_exported
FROM timed
