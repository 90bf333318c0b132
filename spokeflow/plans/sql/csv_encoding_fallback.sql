-- with: exports, csv, reported_in_files
SELECT if(is_utf8, 'utf-8', 'latin-1') AS encoding, departure_name, count(*) AS row_count
FROM reported GROUP BY ALL
