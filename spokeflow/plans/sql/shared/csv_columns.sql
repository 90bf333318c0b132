csv_columns AS (
    SELECT file_path, (place - 1)::INT AS column_no, header[place] AS column_name,
           [cells[place] FOR cells IN body IF cells[place] IS NOT NULL] AS texts
    FROM (SELECT *, generate_subscripts(header, 1) AS place FROM csv_files WHERE problem IS NULL)
)
