-- with: exports, csv, reported_in_files, trips
SELECT 'raw/' || period || '.csv' AS object_key, cell.key AS column_name,
       if(cell.key = 'departure', strftime(departed_at, '%Y-%m-%d %H:%M:%S.%f'), cell.value) AS value,
       count(*) AS occurrences
FROM (SELECT period, departed_at, unnest(map_entries(field)) AS cell FROM trips)
WHERE cell.value IS NOT NULL GROUP BY ALL
