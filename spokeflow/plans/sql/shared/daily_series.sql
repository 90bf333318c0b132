daily_series AS (
    SELECT file_path,
           if(regexp_full_match(field['date'], '\d{4}-\d\d-\d\d'),
              try_cast(field['date'] AS DATE), NULL) AS date,
           means[1] AS avg_distance, means[2] AS avg_duration,
           means[3] AS avg_speed, means[4] AS avg_temperature
    FROM (
        SELECT *, [if(regexp_full_match(field[name], '-?\d+(\.\d+)?([eE][+-]?\d+)?'),
                      try_cast(field[name] AS DOUBLE), NULL)
                   FOR name IN ['avg_distance', 'avg_duration', 'avg_speed', 'avg_temperature']] AS means
        FROM csv_rows
    )
)
