WITH homes AS (
    SELECT customer_id, last(city ORDER BY customer_key) AS city FROM stored_customers WHERE is_current GROUP BY ALL
)
SELECT city, count(*) FILTER (NOT is_now) AS orders_then, sum(revenue) FILTER (NOT is_now) AS revenue_then,
    count(*) FILTER (is_now) AS orders_now, sum(revenue) FILTER (is_now) AS revenue_now
FROM (
    SELECT revenue, unnest([false, true]) AS is_now,
        unnest([sales.city, if(homes.customer_id IS NULL, sales.city, homes.city)]) AS city
    FROM sales LEFT JOIN homes ON homes.customer_id = sales.customer_id
    WHERE sales.customer_id IS NOT NULL
)
GROUP BY ALL
