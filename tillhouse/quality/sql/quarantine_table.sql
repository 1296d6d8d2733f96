SELECT load_date, reject_reason, order_id, customer_id, customer_city, product_id, quantity, order_date, feed_seq
FROM tagged
WHERE reject_reason IS NOT NULL
