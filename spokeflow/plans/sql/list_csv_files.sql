-- with: exports
SELECT file_path, modified_at, octet_length(content) AS size FROM files
