WITH changes AS (
    SELECT incoming.*, stored.product_key AS replaces
    FROM (
        SELECT * FROM raw_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY feed_seq DESC) = 1
    ) AS incoming
    LEFT JOIN (
        SELECT * FROM stored_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_key DESC) = 1
    ) AS stored ON stored.product_id IS NOT DISTINCT FROM incoming.product_id
    WHERE stored.product_key IS NULL
        OR stored.category IS DISTINCT FROM incoming.category
        OR stored.unit_price IS DISTINCT FROM incoming.unit_price
)
SELECT stored_products.*, DATE '2026-01-01' AS effective_date,
    CASE WHEN replaces IS NOT NULL THEN DATE '2026-06-01' END AS expiry_date, replaces IS NULL AS is_current
FROM stored_products LEFT JOIN changes ON product_key = replaces
UNION ALL
SELECT (SELECT greatest(max(product_key), 0) FROM stored_products) + row_number() OVER (ORDER BY product_id NULLS FIRST),
    product_id, product_name, category, unit_price, DATE '2026-06-01', NULL, true
FROM changes
