-- with: exports, csv, csv_columns
SELECT lower(column_name) AS column_name, count(DISTINCT file_path) AS files_with,
       (SELECT count(*) FROM csv_files WHERE problem IS NULL) - files_with AS files_without,
       count(DISTINCT column_name) AS spellings, count(DISTINCT column_no) AS positions,
       sum(len(texts))::BIGINT AS filled, (SELECT count(*) FROM csv_rows) - filled AS missing
FROM csv_columns GROUP BY lower(column_name)
