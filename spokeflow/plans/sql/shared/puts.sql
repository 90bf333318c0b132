-- Each put once, with its status, and the good ones with their types.
puts AS (
    SELECT put_id, sent_at,
           if(json_type(item, '$.date.S') = 'VARCHAR', item ->> '$.date.S', NULL) AS date,
           if(json_type(item, '$.metric_type.S') = 'VARCHAR', item ->> '$.metric_type.S', NULL) AS metric_type,
           if(json_type(item, '$.station_name.S') = 'VARCHAR', item ->> '$.station_name.S', NULL) AS station_name,
           if(json_type(item, '$.departure_count.N') = 'VARCHAR', item ->> '$.departure_count.N', NULL) AS departure_text,
           if(json_type(item, '$.return_count.N') = 'VARCHAR', item ->> '$.return_count.N', NULL) AS return_text,
           CASE WHEN item IS NULL THEN 'bad_json'
                WHEN coalesce(date, '') = '' OR coalesce(metric_type, '') = '' THEN 'bad_key'
                WHEN NOT regexp_full_match(departure_text, '-?\d{1,15}')
                  OR NOT regexp_full_match(return_text, '-?\d{1,15}') THEN 'bad_count'
                ELSE 'ok' END AS status
    FROM (
        SELECT DISTINCT put_id, sent_at, CASE WHEN try(json_type(item)) = 'OBJECT' THEN item END AS item
        FROM item_puts
    )
),
good_puts AS (
    SELECT put_id, sent_at, date, metric_type, station_name,
           try_cast(departure_text AS BIGINT) AS departure_count,
           try_cast(return_text AS BIGINT) AS return_count
    FROM puts WHERE status = 'ok'
)
