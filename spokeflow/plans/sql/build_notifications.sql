SELECT bucket, object_key,
       to_json({'Records': [{
           'eventSource': 'aws:s3', 'awsRegion': 'us-east-1', 'eventName': 'ObjectCreated:Put',
           's3': {'bucket': {'name': bucket}, 'object': {'key': array_to_string([
               CASE WHEN regexp_full_match(letter, '[A-Za-z0-9/._*-]') THEN letter
                    WHEN letter = ' ' THEN '+'
                    ELSE regexp_replace(hex(encode(letter)), '..', '%\0', 'g') END
               FOR letter IN regexp_extract_all(object_key, '(?s).')], '')}}
       }]})::VARCHAR AS message
FROM bucket_objects WHERE object_key LIKE 'metrics/%.csv'
