SELECT * EXCLUDE (received_at) FROM raw_orders WHERE order_id > (SELECT coalesce(max(order_id), 0) FROM stored_facts)
