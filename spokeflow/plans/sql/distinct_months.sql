-- with: reported_in_table, trips
SELECT period, count(*) AS trips, count(DISTINCT date) AS active_days,
       min(departed_at) AS first_departure, max(departed_at) AS last_departure
FROM trips GROUP BY period
