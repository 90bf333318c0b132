-- with: reported_in_table, trips
SELECT period, count(*) AS row_count,
       count(*) - count(DISTINCT (departure, return_time, departure_id, departure_name, return_id,
                                  return_name, distance, duration, speed, temperature)) AS repeated_rows,
       count(*) FILTER (received_at > departed_at + INTERVAL 48 HOUR) AS late_rows,
       count(*) FILTER (coalesce(departure_name, '') = '' OR coalesce(return_name, '') = '')
           AS unnamed_rows,
       count(*) FILTER (returned_at IS NULL OR returned_at < departed_at) AS bad_return_rows,
       count(*) FILTER ((isfinite(distance) AND distance > 0 AND isfinite(duration) AND duration > 0)
                        IS NOT TRUE) AS bad_measure_rows
FROM timed GROUP BY period
