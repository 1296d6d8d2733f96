SELECT order_id, product_key, customer_key, date_key, quantity, revenue
FROM newest_loadable AS o
JOIN product_members USING (product_id)
JOIN date_members USING (order_date)
JOIN pair_members AS c ON c.customer_id = o.customer_id AND c.city IS NOT DISTINCT FROM o.customer_city
