-- with: reported_in_table, trips
WITH names AS (
    SELECT id, departed_at, min(name) AS name
    FROM (SELECT departed_at, unnest([departure_id, return_id]) AS id, unnest([departure_name, return_name]) AS name
          FROM trips)
    WHERE replace(name, ' ', '') <> '' GROUP BY ALL
),
readings AS (SELECT departed_at, min(temperature) AS degrees FROM trips WHERE isfinite(temperature) GROUP BY ALL),
repaired AS (
    SELECT t.departed_at, departure_id, return_id,
           if(replace(departure_name, ' ', '') <> '', departure_name, NULL) AS own_start,
           if(replace(return_name, ' ', '') <> '', return_name, NULL) AS own_end,
           if(isfinite(temperature), temperature, NULL) AS own_degrees,
           coalesce(own_start, d.name, (SELECT min_by(name, departed_at) FROM names WHERE id = departure_id)) AS start_name,
           coalesce(own_end, r.name, (SELECT min_by(name, departed_at) FROM names WHERE id = return_id)) AS end_name,
           coalesce(own_degrees, w.degrees, (SELECT min_by(degrees, departed_at) FROM readings)) AS warmth
    FROM trips t
    ASOF LEFT JOIN names d ON d.id = departure_id AND t.departed_at >= d.departed_at
    ASOF LEFT JOIN names r ON r.id = return_id AND t.departed_at >= r.departed_at
    ASOF LEFT JOIN readings w ON t.departed_at >= w.departed_at
)
SELECT departed_at AS departure, departure_id, start_name AS departure_name, return_id, end_name AS return_name,
       warmth AS temperature,
       (start_name IS DISTINCT FROM own_start)::INT + (end_name IS DISTINCT FROM own_end)::INT
           + (warmth IS DISTINCT FROM own_degrees)::INT AS filled
FROM repaired
