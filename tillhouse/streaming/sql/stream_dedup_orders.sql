SELECT DISTINCT order_id, customer_id, customer_city, product_id, quantity, order_date
FROM raw_orders
WHERE order_id IS NOT NULL
