SELECT departure_name, return_name, count(*) AS trips
FROM raw_trips WHERE departure_name <> '' AND return_name <> ''
GROUP BY ALL ORDER BY trips DESC, departure_name, return_name LIMIT 100
