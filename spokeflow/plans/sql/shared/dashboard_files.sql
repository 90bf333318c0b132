files AS (SELECT *, false AS is_export FROM daily_files)
