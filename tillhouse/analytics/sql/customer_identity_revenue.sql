WITH RECURSIVE links AS (
    SELECT old_customer_id AS one, new_customer_id AS other FROM customer_id_changes
    UNION
    SELECT new_customer_id, old_customer_id FROM customer_id_changes
),
reached AS (
    SELECT customer_id AS origin, customer_id
    FROM (SELECT customer_id FROM stored_customers UNION SELECT one FROM links)
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT one FROM links WHERE other < one)
    UNION
    SELECT origin, other FROM reached JOIN links ON one = customer_id WHERE other > origin
)
SELECT identity_id, count(DISTINCT customer_id) AS member_ids, count(order_id) AS orders, sum(revenue) AS revenue
FROM (SELECT customer_id, min(origin) AS identity_id FROM reached GROUP BY ALL) LEFT JOIN sales USING (customer_id)
GROUP BY ALL
