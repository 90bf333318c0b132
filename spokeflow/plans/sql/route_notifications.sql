-- with: entries
SELECT delivery_id, record_no, entry_no, bucket, object_key,
       replace(replace(split_part(object_key, '/', -1), 'metrics_', ''), '.csv', '') AS period
FROM announced
