flow AS (
    SELECT coalesce(d.period, r.period) AS period,
           coalesce(departure_name, return_name) AS station_name,
           coalesce(d.n, 0) AS departure_count, coalesce(r.n, 0) AS return_count
    FROM (SELECT period, departure_name, count(*) AS n FROM trips GROUP BY ALL) d
    FULL JOIN (SELECT period, return_name, count(*) AS n FROM trips GROUP BY ALL) r
      ON d.period = r.period AND departure_name = return_name
)
