-- with: reported_in_table, trips, flow
SELECT * FROM flow
