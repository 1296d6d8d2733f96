WITH folded AS (
    SELECT product_id,
        translate(trim(product_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded_id
    FROM (SELECT product_id FROM raw_orders UNION SELECT product_id FROM catalogue)
),
suggestions AS (
    SELECT folded_id, min(product_id) AS suggested_product_id FROM catalogue JOIN folded USING (product_id) GROUP BY ALL
)
SELECT product_id, count(*) AS row_count, count(DISTINCT order_id) AS orders, min(load_date) AS first_seen,
    max(load_date) AS last_seen, suggested_product_id
FROM tagged JOIN folded USING (product_id) ANTI JOIN catalogue USING (product_id) LEFT JOIN suggestions USING (folded_id)
GROUP BY ALL
