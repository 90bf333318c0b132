WITH RECURSIVE legs AS (
    SELECT departure_id, return_id, list_sort(list(duration))[(count(*) + 1) // 2] AS seconds
    FROM raw_trips WHERE departure_id <> return_id AND isfinite(duration) AND duration > 0 GROUP BY ALL
),
best(station_id, ride_seconds) USING KEY (station_id) AS (
    (SELECT departure_id, 0::DOUBLE FROM raw_trips WHERE departure_id IS NOT NULL
     GROUP BY departure_id ORDER BY count(*) DESC, departure_id LIMIT 1)
    UNION ALL
    SELECT return_id, min(best.ride_seconds + seconds)
    FROM best
    JOIN legs ON departure_id = best.station_id
    LEFT JOIN recurring.best known ON known.station_id = return_id
    WHERE best.ride_seconds + seconds < coalesce(known.ride_seconds, 'infinity'::DOUBLE)
    GROUP BY return_id
)
SELECT * FROM best
