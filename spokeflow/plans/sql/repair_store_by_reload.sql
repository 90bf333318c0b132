-- with: puts, objects, csv, metric_rows, latest_items
WITH written AS (
    SELECT date, metric_type, struct_pack(station_name, departure_count, return_count) AS earlier
    FROM (SELECT * FROM good_puts UNION ALL BY NAME SELECT * FROM stored_metrics)
    QUALIFY row_number() OVER (PARTITION BY date, metric_type ORDER BY sent_at DESC NULLS LAST, put_id DESC) = 1
),
reloaded AS (
    SELECT date, metric_type, struct_pack(station_name, departure_count, return_count) AS later FROM latest_items
)
SELECT date, metric_type, unnest(coalesce(later, earlier)),
       CASE WHEN later IS NULL THEN 'no_file' WHEN earlier IS NULL THEN 'added'
            WHEN later IS DISTINCT FROM earlier THEN 'repaired' ELSE 'confirmed' END AS outcome
FROM written FULL JOIN reloaded USING (date, metric_type)
