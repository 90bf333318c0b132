-- with: puts
SELECT date, metric_type, row_number() OVER versions::INT AS version_no, put_id, station_name,
       departure_count, return_count, sent_at AS valid_from, lead(sent_at) OVER versions AS valid_to
FROM (
    SELECT * FROM good_puts
    WINDOW sent AS (PARTITION BY date, metric_type ORDER BY sent_at, put_id)
    QUALIFY row_number() OVER sent = 1
         OR station_name IS DISTINCT FROM lag(station_name) OVER sent
         OR departure_count IS DISTINCT FROM lag(departure_count) OVER sent
         OR return_count IS DISTINCT FROM lag(return_count) OVER sent
)
WINDOW versions AS (PARTITION BY date, metric_type ORDER BY sent_at, put_id)
