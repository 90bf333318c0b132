SELECT bucket, min(object_key) AS object_key
FROM bucket_objects WHERE object_key LIKE 'raw%.csv' GROUP BY bucket
