WITH changes AS (
    SELECT incoming.*, stored.customer_key AS replaces
    FROM (
        SELECT * FROM customer_feed QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feed_seq DESC) = 1
    ) AS incoming
    LEFT JOIN (
        SELECT * FROM stored_customers WHERE is_current
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_key DESC) = 1
    ) AS stored ON stored.customer_id IS NOT DISTINCT FROM incoming.customer_id
    WHERE stored.customer_key IS NULL OR stored.city IS DISTINCT FROM incoming.city
)
SELECT * FROM stored_customers ANTI JOIN changes ON customer_key = replaces
UNION ALL
SELECT * REPLACE (DATE '2026-06-01' AS expiry_date, false AS is_current)
FROM stored_customers SEMI JOIN changes ON customer_key = replaces
UNION ALL
SELECT (SELECT greatest(max(customer_key), 0) FROM stored_customers) + row_number() OVER (ORDER BY customer_id NULLS FIRST),
    customer_id, city, segment, DATE '2026-06-01', NULL, true
FROM changes
