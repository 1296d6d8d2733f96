SELECT order_id, product_key, customer_key, date_key, quantity, quantity * unit_price AS revenue
FROM clean
JOIN product_members USING (product_id)
JOIN date_members USING (order_date)
JOIN pair_members USING (customer_id)
