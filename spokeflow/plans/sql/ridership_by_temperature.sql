-- with: reported_in_table, trips
SELECT band_start, count(DISTINCT date) AS days, count(*) AS trips,
       count(*) / count(DISTINCT date) AS trips_per_day,
       avg(speed) FILTER (isfinite(speed)) AS avg_speed
FROM trips
JOIN (
    SELECT date, (5 * floor(avg(try_cast(temperature AS DECIMAL(18, 12)))
                            FILTER (temperature BETWEEN -60 AND 60) / 5))::INT AS band_start
    FROM trips GROUP BY date
) USING (date)
GROUP BY band_start
