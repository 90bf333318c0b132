WITH RECURSIVE ties AS (
    SELECT departure_id AS station_id, return_id AS other FROM raw_trips
    UNION SELECT return_id, departure_id FROM raw_trips
),
reached(station_id, origin) AS (
    SELECT station_id, station_id FROM ties WHERE station_id IS NOT NULL
    UNION SELECT other, origin FROM reached JOIN ties USING (station_id) WHERE other > origin
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size
FROM (SELECT station_id, min(origin) AS network_id FROM reached GROUP BY station_id)
