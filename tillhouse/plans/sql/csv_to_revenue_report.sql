WITH products AS (
    SELECT * FROM csv_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY unit_price DESC NULLS LAST, category DESC NULLS LAST) = 1
)
SELECT category, sum(quantity * unit_price) AS total_revenue
FROM (
    SELECT * FROM csv_orders JOIN products USING (product_id)
    WHERE order_id > 0 AND quantity > 0 AND order_date IS NOT NULL AND trim(customer_id, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC, quantity DESC, product_id DESC) = 1
)
GROUP BY ALL
