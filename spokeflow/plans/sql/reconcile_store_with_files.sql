-- with: objects, csv, metric_rows, latest_items
SELECT date, metric_type,
       CASE WHEN s.date IS NULL THEN 'not_stored' WHEN f.date IS NULL THEN 'no_file'
            ELSE 'differs' END AS status,
       f.departure_count AS file_departures, f.return_count AS file_returns,
       s.departure_count AS stored_departures, s.return_count AS stored_returns
FROM latest_items f FULL JOIN stored_metrics s USING (date, metric_type)
WHERE f.date IS NULL OR f.departure_count IS DISTINCT FROM s.departure_count
   OR f.return_count IS DISTINCT FROM s.return_count
