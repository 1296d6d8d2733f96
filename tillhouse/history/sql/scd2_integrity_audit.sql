WITH covering AS (
    SELECT customer_key, [customer_id] AS owner, effective_date AS since, coalesce(expiry_date, DATE 'infinity') AS until
    FROM stored_customers
    WHERE since < until
),
overlapping AS (
    SELECT a.owner FROM covering AS a JOIN covering AS b USING (owner)
    WHERE a.customer_key < b.customer_key AND a.since < b.until AND b.since < a.until
),
interrupted AS (
    SELECT a.owner FROM covering AS a JOIN covering AS b USING (owner)
    GROUP BY a.owner, a.until
    HAVING bool_or(b.since > a.until) AND NOT bool_or(b.since <= a.until AND a.until < b.until)
)
SELECT * FROM (
    SELECT customer_id, count(*) FILTER (is_current) AS current_versions,
        count(*) FILTER (is_current = (expiry_date IS NOT NULL)) AS flag_mismatches,
        count(*) FILTER (expiry_date = effective_date) AS empty_versions,
        count(*) FILTER (expiry_date < effective_date) AS reversed_versions,
        EXISTS (SELECT 1 FROM overlapping WHERE owner[1] IS NOT DISTINCT FROM customer_id) AS has_overlap,
        EXISTS (SELECT 1 FROM interrupted WHERE owner[1] IS NOT DISTINCT FROM customer_id) AS has_gap
    FROM stored_customers
    GROUP BY customer_id
)
WHERE current_versions <> 1 OR flag_mismatches > 0 OR empty_versions > 0 OR reversed_versions > 0 OR has_overlap OR has_gap
