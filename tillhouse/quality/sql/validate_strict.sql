SELECT order_id, customer_id, customer_city, product_id, quantity, order_date, feed_seq,
    CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN row_number() OVER (PARTITION BY order_id, reason ORDER BY feed_seq DESC) > 1 THEN 'duplicate_order_id'
    END AS reject_reason
FROM (
    SELECT *,
        CASE
            WHEN reject_reason IS NOT NULL THEN reject_reason
            WHEN product_id IS NULL THEN 'missing_product_id'
            WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN order_date IS NULL THEN 'missing_order_date'
        END AS reason
    FROM tagged
)
