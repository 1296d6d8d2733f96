SELECT order_id, year, month, quantity, coalesce(quantity * unit_price, revenue) AS revenue,
    unit_price IS NOT NULL AS restated
FROM sales LEFT JOIN (SELECT product_id, unit_price, 2025 AS year, 12 AS month FROM catalogue) USING (product_id, year, month)
