SELECT * EXCLUDE (received_at, load_date) FROM tagged
