SELECT product_key, catalogue.*, false AS is_new FROM stored_products JOIN catalogue USING (product_id)
UNION ALL
SELECT *, false FROM stored_products ANTI JOIN catalogue USING (product_id)
UNION ALL
SELECT (SELECT coalesce(max(product_key), 0) FROM stored_products) + row_number() OVER (ORDER BY product_id), *, true
FROM catalogue ANTI JOIN stored_products USING (product_id)
