identities AS (
    WITH RECURSIVE links AS (
        SELECT station_id, station_name, count(*) AS uses
        FROM (
            SELECT departure_id AS station_id, departure_name AS station_name FROM raw_trips
            UNION ALL SELECT return_id, return_name FROM raw_trips
        )
        WHERE station_id IS NOT NULL AND replace(station_name, ' ', '') <> '' GROUP BY ALL
    ),
    reached(station_id, origin) AS (
        SELECT station_id, station_id FROM links
        UNION
        SELECT other.station_id, origin
        FROM reached JOIN links own USING (station_id) JOIN links other USING (station_name)
    ),
    grouped AS (
        SELECT *, sum(uses) OVER (PARTITION BY station_name) AS name_uses
        FROM links JOIN (SELECT station_id, min(origin) AS group_id FROM reached GROUP BY ALL) USING (station_id)
    )
    SELECT station_id, station_name, uses, group_id,
           first(station_name) OVER (PARTITION BY group_id ORDER BY name_uses DESC, station_name) AS main_name
    FROM grouped
)
