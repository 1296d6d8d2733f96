WITH days AS (
    SELECT customer_id, city, load_date AS effective_date
    FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id, load_date ORDER BY feed_seq DESC) = 1
)
SELECT *, lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) AS expiry_date,
    expiry_date IS NULL AS is_current
FROM (SELECT * FROM days QUALIFY [city] IS DISTINCT FROM lag([city]) OVER (PARTITION BY customer_id ORDER BY effective_date))
