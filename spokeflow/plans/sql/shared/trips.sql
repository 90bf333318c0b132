-- Reported trips with their parsed times, and those among them that have a valid departure.
valid_times AS (
    SELECT text, try_cast(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS time
    FROM (SELECT departure AS text FROM reported UNION SELECT return_time FROM reported)
    WHERE text NOT LIKE '0000%' AND regexp_full_match(
        text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
),
timed AS (
    SELECT reported.*, d.time AS departed_at, r.time AS returned_at,
           strftime(d.time, '%Y-%m') AS period, d.time::DATE AS date
    FROM reported
    LEFT JOIN valid_times d ON d.text = departure
    LEFT JOIN valid_times r ON r.text = return_time
),
trips AS (SELECT * FROM timed WHERE departed_at IS NOT NULL)
