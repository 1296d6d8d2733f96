SELECT product_id, product_key,
    CASE WHEN s.product_id IS NULL THEN 'new' WHEN c.product_id IS NULL THEN 'delisted' ELSE 'changed' END AS change,
    change = 'changed' AND s.product_name IS DISTINCT FROM c.product_name AS renamed,
    change = 'changed' AND s.category IS DISTINCT FROM c.category AS recategorised,
    change = 'changed' AND s.unit_price IS DISTINCT FROM c.unit_price AS repriced
FROM (SELECT * FROM stored_products WHERE product_id IS NOT NULL) AS s
FULL JOIN catalogue AS c USING (product_id)
WHERE change <> 'changed' OR renamed OR recategorised OR repriced
