-- with: reported_in_table, trips
SELECT period, count(*) AS trips,
       if(count(DISTINCT temperature) > 1, regr_slope(speed, temperature), NULL) AS slope,
       if(count(DISTINCT temperature) > 1, regr_intercept(speed, temperature), NULL) AS intercept
FROM trips WHERE speed > 0 AND speed <= 50 AND temperature BETWEEN -60 AND 60 GROUP BY period
