WITH RECURSIVE links AS (
    SELECT old_customer_id AS customer_id, arg_max(new_customer_id, feed_seq) AS target
    FROM customer_id_changes
    WHERE old_customer_id IS NOT NULL AND new_customer_id IS NOT NULL
    GROUP BY ALL
    HAVING target <> customer_id
),
resolved AS (
    SELECT customer_id, target AS final_customer_id, 1::BIGINT AS hops
    FROM links WHERE target NOT IN (SELECT customer_id FROM links)
    UNION ALL
    SELECT links.customer_id, final_customer_id, hops + 1 FROM links JOIN resolved ON links.target = resolved.customer_id
)
SELECT customer_id, final_customer_id, hops, hops IS NULL AS in_cycle FROM links LEFT JOIN resolved USING (customer_id)
