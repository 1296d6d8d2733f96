SELECT order_id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - order_id - 1 AS missing_ids
FROM (
    SELECT order_id, lead(order_id) OVER (ORDER BY order_id) AS next_id
    FROM (SELECT order_id FROM raw_orders UNION SELECT order_id FROM stored_facts)
    WHERE order_id > 0
)
WHERE next_id - order_id > 1
