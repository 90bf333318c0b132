reported AS (SELECT * FROM raw_trips)
