-- with: reported_in_table, trips, daily
SELECT * FROM daily
