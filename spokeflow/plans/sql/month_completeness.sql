-- with: reported_in_table, trips
SELECT period, count(*) AS trips,
       avg((days_late <= 1)::INT) AS share_by_day_1,
       avg((days_late <= 7)::INT) AS share_by_day_7,
       avg((days_late <= 30)::INT) AS share_by_day_30,
       greatest(max(days_late), 0)::INT AS days_to_complete
FROM (SELECT period, received_at::DATE - last_day(date) AS days_late FROM trips)
GROUP BY period
