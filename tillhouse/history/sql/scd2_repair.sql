WITH judged AS (
    SELECT *, coalesce(expiry_date > effective_date, true) AS covers FROM stored_customers WHERE customer_id IS NOT NULL
),
counted AS (SELECT *, covers OR NOT bool_or(covers) OVER (PARTITION BY customer_id) AS counts FROM judged),
mended AS (
    SELECT *, if(counts, lead(effective_date) OVER timeline, effective_date) AS ends FROM counted
    WINDOW timeline AS (PARTITION BY customer_id, counts ORDER BY effective_date, customer_key)
)
SELECT * EXCLUDE (covers, counts, ends) REPLACE (ends AS expiry_date, ends IS NULL AS is_current) FROM mended
UNION ALL
SELECT * FROM stored_customers WHERE customer_id IS NULL
