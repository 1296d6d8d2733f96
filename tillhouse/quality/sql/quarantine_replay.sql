SELECT feed_seq, order_id, product_id,
    CASE
        WHEN reject_reason IN ('missing_customer_id', 'invalid_quantity') THEN reject_reason
        WHEN product_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM stored_products AS p WHERE p.product_id = tagged.product_id)
            THEN 'unknown_product'
    END AS first_reason,
    reject_reason AS final_reason,
    reject_reason IS NULL AS released
FROM tagged
WHERE first_reason IS NOT NULL
