-- with: reported_in_table, trips, daily
SELECT * EXCLUDE (trips) FROM daily
