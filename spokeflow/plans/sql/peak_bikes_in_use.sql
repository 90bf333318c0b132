-- with: reported_in_table, trips
WITH rides AS (
    SELECT DISTINCT * EXCLUDE (received_at) FROM trips WHERE returned_at > departed_at
),
instants AS (
    SELECT DISTINCT unnest([departed_at, returned_at, departed_at::DATE, returned_at::DATE]) AS instant FROM rides
)
SELECT instant::DATE AS date, count(*) AS peak_bikes, instant AS peak_at
FROM instants JOIN rides ON departed_at <= instant AND instant < returned_at
GROUP BY instant QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY peak_bikes DESC, instant) = 1
