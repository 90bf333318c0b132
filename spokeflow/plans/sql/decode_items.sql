-- with: puts
SELECT put_id, status, g.date, g.metric_type, g.station_name,
       if(status = 'ok', coalesce(departure_count, 0), NULL) AS departure_count,
       if(status = 'ok', coalesce(return_count, 0), NULL) AS return_count
FROM puts LEFT JOIN good_puts g USING (put_id)
