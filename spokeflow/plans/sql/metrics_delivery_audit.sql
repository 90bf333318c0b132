-- with: entries
SELECT bucket, object_key, count(received_at) AS announcements, max(received_at) AS last_received,
       CASE WHEN modified_at IS NULL THEN 'no_object' WHEN announcements = 0 THEN 'never_announced'
            WHEN last_received < modified_at THEN 'outdated' ELSE 'announced' END AS status,
       min(epoch_us(received_at) - epoch_us(modified_at)) FILTER (received_at >= modified_at)
           // 1000000 AS lag_seconds
FROM announced FULL JOIN bucket_objects USING (bucket, object_key)
WHERE starts_with(object_key, 'metrics/') GROUP BY bucket, object_key, modified_at
