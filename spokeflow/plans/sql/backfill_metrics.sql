-- with: objects, csv, metric_rows, latest_items
SELECT * FROM latest_items
