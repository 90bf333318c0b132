-- Deliveries taken apart into records, messages, entries and announcements of metrics files.
payloads AS (
    SELECT delivery_id, received_at,
           CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS payload
    FROM handler_events
),
records AS (
    SELECT *, CASE WHEN json_type(record, '$.body') = 'VARCHAR'
                   THEN nullif(json_extract_string(record, '$.body'), '') END AS body
    FROM (
        SELECT delivery_id, received_at, unnest(listed) AS record,
               (generate_subscripts(listed, 1) - 1)::INT AS record_no
        FROM (SELECT *, json_extract(payload, '$.Records[*]') AS listed FROM payloads)
    )
),
messages AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS message
    FROM (
        SELECT *, CASE WHEN try(json_type(body, '$.Message')) = 'VARCHAR'
                       THEN try(json_extract_string(body, '$.Message')) ELSE body END AS text
        FROM records
    )
    WHERE try(json_extract_string(text, '$.Event')) IS DISTINCT FROM 's3:TestEvent'
),
entries AS (
    SELECT * EXCLUDE (entry), json_extract_string(entry, '$.s3.bucket.name') AS bucket,
           json_extract_string(entry, '$.s3.object.key') AS raw_key,
           CASE WHEN regexp_full_match(raw_key, '([^%]|%[0-9A-Fa-f]{2})*')
                THEN try(url_decode(replace(raw_key, '+', ' '))) END AS object_key
    FROM (
        SELECT delivery_id, received_at, record_no, unnest(listed) AS entry,
               (generate_subscripts(listed, 1) - 1)::INT AS entry_no
        FROM (
            SELECT *, if(body IS NULL, [record], json_extract(message, '$.Records[*]')) AS listed
            FROM messages
        )
    )
),
announced AS (SELECT * FROM entries WHERE bucket IS NOT NULL AND starts_with(object_key, 'metrics/'))
