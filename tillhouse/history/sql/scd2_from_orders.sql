WITH days AS (
    SELECT customer_id, customer_city AS city, order_date AS effective_date
    FROM clean
    WHERE order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY order_id DESC NULLS LAST, feed_seq DESC) = 1
)
SELECT *, lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) AS expiry_date,
    expiry_date IS NULL AS is_current
FROM (SELECT * FROM days QUALIFY [city] IS DISTINCT FROM lag([city]) OVER (PARTITION BY customer_id ORDER BY effective_date))
