-- with: exports, csv, csv_columns
SELECT file_path, column_no, column_name, inferred_type, len(texts) AS filled,
       if(inferred_type = 'string', NULL, list_min(try_cast(texts AS DOUBLE[]))) AS smallest,
       if(inferred_type = 'string', NULL, list_max(try_cast(texts AS DOUBLE[]))) AS largest
FROM (
    SELECT *, CASE
        WHEN list_bool_and([regexp_full_match(text, '-?\d{1,15}') FOR text IN texts]) THEN 'bigint'
        WHEN list_bool_and([regexp_full_match(text, '-?\d+(\.\d+)?([eE][+-]?\d+)?') FOR text IN texts])
        THEN 'double' ELSE 'string' END AS inferred_type
    FROM csv_columns
)
