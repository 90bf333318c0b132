-- with: exports, csv, reported_old_and_new, trips
SELECT period,
       CASE WHEN NOT is_new THEN 'kept'
            WHEN count(*) OVER (PARTITION BY period) = 2 THEN 'replaced' ELSE 'added' END AS status,
       count(*) AS trips, min(departed_at) AS first_departure, max(departed_at) AS last_departure
FROM trips GROUP BY period, is_new QUALIFY is_new = max(is_new) OVER (PARTITION BY period)
