WITH used AS (
    SELECT DISTINCT feed_seq, order_id, product_id, quantity FROM raw_orders WHERE product_id IS NOT NULL AND quantity > 0
),
medians AS (
    SELECT product_id, list(quantity ORDER BY quantity)[(count(*) + 1) // 2] AS median_quantity FROM used GROUP BY ALL
),
deviations AS (
    SELECT product_id, median_quantity,
        list_sort(list(abs(quantity - median_quantity)))[(count(*) + 1) // 2] AS median_deviation
    FROM used JOIN medians USING (product_id)
    GROUP BY ALL
)
SELECT * FROM used JOIN deviations USING (product_id)
WHERE quantity > median_quantity + 10 * greatest(median_deviation, 1)::BIGINT
