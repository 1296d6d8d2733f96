WITH new_orders AS (
    SELECT * FROM newest_loadable WHERE order_id > (SELECT coalesce(max(order_id), 0) FROM stored_facts)
),
versions AS (
    SELECT buyer.customer_id, buyer.city, coalesce(stored.effective_date, DATE '2026-07-01') AS effective_date
    FROM (SELECT customer_id, last(customer_city ORDER BY order_id) AS city FROM new_orders GROUP BY ALL) AS buyer
    LEFT JOIN (
        SELECT * FROM stored_customers WHERE is_current
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_key DESC) = 1
    ) AS stored ON stored.customer_id = buyer.customer_id AND stored.city IS NOT DISTINCT FROM buyer.city
)
SELECT order_id, customer_id, city, effective_date, order_date, quantity, revenue FROM sales
UNION ALL
SELECT order_id, customer_id, city, effective_date, order_date, quantity, revenue
FROM new_orders JOIN versions USING (customer_id)
