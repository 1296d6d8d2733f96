SELECT order_id, customer_id, customer_city, product_id, quantity, order_date,
    if(
        order_id IN (SELECT order_id FROM loadable JOIN daily_marks USING (load_date) WHERE order_id > mark_before),
        'update', 'insert'
    ) AS action
FROM newest_loadable JOIN daily_marks USING (load_date)
WHERE order_id <= mark_before
