-- with: objects, csv
SELECT r.bucket, r.object_key, 'metrics/metrics_' || r.object_key[5:] AS metrics_key,
       CASE WHEN m.bucket IS NULL THEN 'missing' WHEN m.problem IS NOT NULL THEN 'unreadable'
            WHEN m.modified_at < r.modified_at THEN 'stale' ELSE 'current' END AS status,
       if(r.problem IS NULL, len(r.body), NULL) AS trips
FROM csv_files r
LEFT JOIN csv_files m ON m.bucket = r.bucket AND m.object_key = 'metrics/metrics_' || r.object_key[5:]
WHERE regexp_full_match(r.object_key, 'raw/[^/]*\.csv')
