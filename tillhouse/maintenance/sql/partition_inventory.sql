SELECT year, month, count(*) AS row_count, min(order_id) AS min_order_id, max(order_id) AS max_order_id,
    sum(revenue) AS revenue
FROM sales
GROUP BY ALL
