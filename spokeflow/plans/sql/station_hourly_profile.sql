-- with: reported_in_table, trips
SELECT *, departures / sum(departures) OVER (PARTITION BY station_name) AS share
FROM (
    SELECT departure_name AS station_name, isodow(departed_at)::INT AS weekday,
           hour(departed_at)::INT AS hour_of_day, count(*) AS departures
    FROM trips WHERE departure_name <> '' GROUP BY ALL
)
