SELECT order_date, count(*) FILTER (NOT is_late) AS orders, sum(revenue) FILTER (NOT is_late) AS revenue,
    count(*) FILTER (is_late) AS late_orders
FROM (
    SELECT *, load_date - order_date > 7 AS is_late
    FROM loadable
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_seq) = 1
)
GROUP BY ALL
