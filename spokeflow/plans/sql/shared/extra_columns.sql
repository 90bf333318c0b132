-- Each row's values beyond the usual trip columns, as a JSON object.
whole_rows AS (
    SELECT *, nullif(to_json(map_from_entries(list_sort(
               [entry FOR entry IN map_entries(field) IF entry.value IS NOT NULL AND entry.key NOT IN (
                   'departure', 'return_time', 'departure_id', 'departure_name', 'return_id', 'return_name',
                   'distance', 'duration', 'speed', 'temperature')])))::VARCHAR, '{}') AS extra
    FROM timed
)
