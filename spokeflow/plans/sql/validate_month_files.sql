-- with: waiting_files, csv, reported_in_files, trips
SELECT bucket, file_name,
       coalesce(fault, CASE WHEN len(body) = 0 THEN 'no_rows'
                            WHEN strays > 0 THEN 'stray_rows' ELSE 'ok' END) AS status,
       if(fault IS NULL, len(body), NULL) AS data_rows, if(fault IS NULL, strays, NULL) AS stray_rows
FROM (
    SELECT *, len(body) - coalesce(fitting, 0) AS strays,
           CASE WHEN file_name NOT LIKE '%.csv' THEN 'not_csv'
                WHEN problem IS NOT NULL THEN 'unreadable'
                WHEN NOT list_has_all(header, ['departure', 'departure_name', 'return_name'])
                THEN 'missing_columns'
                WHEN NOT regexp_full_match(file_name, '\d{4}-(0[1-9]|1[0-2])\.csv')
                THEN 'bad_name' END AS fault
    FROM csv_files
    LEFT JOIN (
        SELECT bucket, file_name, count(*) AS fitting FROM trips
        WHERE file_name = period || '.csv' GROUP BY ALL
    ) USING (bucket, file_name)
)
