WITH days AS (
    SELECT customer_id, city, effective_date
    FROM (
        SELECT customer_id, city, effective_date, 0 AS source, customer_key AS number FROM stored_customers
        UNION ALL
        SELECT customer_id, city, coalesce(changed_on, load_date), 1, feed_seq FROM customer_feed
    )
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date ORDER BY source DESC, number DESC) = 1
)
SELECT *, lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) AS expiry_date,
    expiry_date IS NULL AS is_current
FROM (SELECT * FROM days QUALIFY [city] IS DISTINCT FROM lag([city]) OVER (PARTITION BY customer_id ORDER BY effective_date))
