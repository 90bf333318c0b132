-- with: reported_in_table, trips, flow, flow_items
SELECT * FROM flow_items
