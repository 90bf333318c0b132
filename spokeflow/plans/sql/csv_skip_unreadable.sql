-- with: exports, csv
SELECT file_path, problem FROM csv_files WHERE problem IS NOT NULL
