-- with: reported_in_table, trips, flow
WITH dated AS (SELECT *, (period || '-01')::DATE AS month FROM flow WHERE station_name <> '')
SELECT f.period, f.station_name, f.departure_count, f.return_count,
       coalesce(m.departure_count, 0) AS previous_month_departures,
       coalesce(y.departure_count, 0) AS previous_year_departures,
       sum(f.return_count - f.departure_count)
           OVER (PARTITION BY f.station_name ORDER BY f.month)::BIGINT AS cumulative_net_flow
FROM dated f
LEFT JOIN dated m ON m.station_name = f.station_name AND m.month = f.month - INTERVAL 1 MONTH
LEFT JOIN dated y ON y.station_name = f.station_name AND y.month = f.month - INTERVAL 1 YEAR
