SELECT order_id, product_id, customer_id, order_date, quantity, quantity * unit_price AS revenue,
    year(order_date)::INT AS year, month(order_date)::INT AS month
FROM csv_orders JOIN (SELECT product_id, max(unit_price) AS unit_price FROM csv_products GROUP BY ALL) USING (product_id)
WHERE quantity > 0 AND trim(customer_id, ' ') <> '' AND year = 2026 AND month = 1
