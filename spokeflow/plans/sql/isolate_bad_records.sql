-- with: entries, objects, csv
SELECT delivery_id, record_no, entry_no,
       if(modified_at IS NULL, 'missing_object', 'unreadable_object') AS reason, bucket, object_key
FROM announced LEFT JOIN csv_files USING (bucket, object_key)
WHERE modified_at IS NULL OR problem IS NOT NULL
UNION ALL
SELECT delivery_id, record_no, entry_no, 'bad_entry', NULL, NULL FROM entries
WHERE bucket IS NULL OR object_key IS NULL
UNION ALL
SELECT delivery_id, record_no, NULL, 'bad_message', NULL, NULL FROM messages
WHERE body IS NOT NULL AND (message IS NULL OR json_extract(message, '$.Records')::VARCHAR = '[]')
UNION ALL
SELECT delivery_id, NULL, NULL, 'bad_payload', NULL, NULL FROM payloads WHERE payload IS NULL
