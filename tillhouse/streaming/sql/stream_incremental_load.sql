SELECT order_id, product_id, customer_id, order_date, quantity, revenue FROM newest_loadable
