SELECT order_id, product_id, customer_id, customer_city AS city, order_date, quantity, revenue
FROM loadable
WHERE (load_date < DATE '2026-04-01' AND order_id > 0)
    OR order_id > (SELECT greatest(max(order_id), 0) FROM clean WHERE load_date < DATE '2026-04-01')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_seq DESC) = 1
