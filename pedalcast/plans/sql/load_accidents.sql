SELECT * EXCLUDE (layout, received_at) FROM accident_rows
