SELECT order_id, count(*) AS row_count, count(DISTINCT feed_seq) AS deliveries,
    count(DISTINCT row(customer_id, customer_city, product_id, quantity, order_date)) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT [customer_city]) > 1 THEN 'customer_city' END,
        CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
        CASE WHEN count(DISTINCT [quantity]) > 1 THEN 'quantity' END,
        CASE WHEN count(DISTINCT [order_date]) > 1 THEN 'order_date' END
    ) AS changed_columns
FROM raw_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
