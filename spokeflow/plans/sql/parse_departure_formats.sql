-- with: reported_in_table, trips
SELECT departure AS departure_text, departure_name,
       CASE WHEN coalesce(departure, '') = '' THEN 'missing'
            WHEN departed_at IS NOT NULL THEN 'iso'
            WHEN declared IS NOT NULL THEN 'declared' ELSE 'invalid' END AS status,
       coalesce(departed_at, declared) AS departure,
       strftime(coalesce(departed_at, declared), '%Y-%m') AS period
FROM (
    SELECT *, CASE WHEN regexp_full_match(departure, '\d\d\.\d\d\.\d{4} \d\d:\d\d')
                    AND departure NOT LIKE '%.0000 %'
                   THEN try_strptime(departure, '%d.%m.%Y %H:%M') END AS declared
    FROM timed
)
