SELECT order_id, load_date, product_id, customer_id, order_date, quantity, revenue
FROM loadable
WHERE load_date IN (SELECT load_date FROM tagged GROUP BY ALL HAVING count(reject_reason) * 20 <= count(*))
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_seq DESC) = 1
