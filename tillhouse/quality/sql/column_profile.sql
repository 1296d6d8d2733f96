WITH counted AS (
    SELECT column_name, number, text, count(*) AS n
    FROM (
        SELECT 'order_id' AS column_name, order_id AS number, order_id::VARCHAR AS text FROM raw_orders
        UNION ALL SELECT 'customer_id', 0, customer_id FROM raw_orders
        UNION ALL SELECT 'customer_city', 0, customer_city FROM raw_orders
        UNION ALL SELECT 'product_id', 0, product_id FROM raw_orders
        UNION ALL SELECT 'quantity', quantity, quantity::VARCHAR FROM raw_orders
        UNION ALL SELECT 'order_date', order_date - DATE '1970-01-01', order_date::VARCHAR FROM raw_orders
    )
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count, count(text) AS distinct_count,
    first(text ORDER BY number, text) FILTER (text IS NOT NULL) AS min_value,
    last(text ORDER BY number, text) FILTER (text IS NOT NULL) AS max_value,
    first(text ORDER BY n DESC, number, text) FILTER (text IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
FROM (SELECT unnest(['order_id', 'customer_id', 'customer_city', 'product_id', 'quantity', 'order_date']) AS column_name)
LEFT JOIN counted USING (column_name)
GROUP BY ALL
