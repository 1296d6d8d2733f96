SELECT order_id, order_date, year, month, product_id, product_name, category, customer_id, city, segment,
    quantity, revenue
FROM sales
