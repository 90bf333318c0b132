reported AS (
    SELECT *, field['departure'] AS departure, field['return_time'] AS return_time,
           field['departure_id'] AS departure_id, field['departure_name'] AS departure_name,
           field['return_id'] AS return_id, field['return_name'] AS return_name,
           field['distance'] AS distance, field['duration'] AS duration, field['speed'] AS speed,
           field['temperature'] AS temperature, field['note'] AS note
    FROM csv_rows
)
