SELECT order_id,
    CASE WHEN load_date > DATE '2026-01-03' THEN 'kept' WHEN quantity IS NOT NULL THEN 'restored' ELSE 'removed' END
        AS outcome,
    product_key, customer_key, date_key, quantity, revenue
FROM (SELECT DISTINCT order_id FROM fact_batches WHERE load_date = DATE '2026-01-03')
LEFT JOIN (SELECT * FROM fact_versions WHERE load_date IS DISTINCT FROM DATE '2026-01-03') USING (order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC NULLS LAST) = 1
