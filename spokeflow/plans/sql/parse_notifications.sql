-- with: entries
SELECT delivery_id, record_no,
       try(json_extract_string(body, '$.Records[0].s3.bucket.name')) AS bucket,
       try(json_extract_string(body, '$.Records[0].s3.object.key')) AS raw_key
FROM records WHERE body IS NOT NULL
