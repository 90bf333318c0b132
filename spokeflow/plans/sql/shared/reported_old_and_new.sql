reported AS (
    SELECT departure, return_time, false AS is_new FROM raw_trips
    UNION ALL SELECT field['departure'], field['return_time'], true FROM csv_rows
)
