WITH timeline AS (
    SELECT customer_id, city, segment, load_date, NULL AS customer_key
    FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id, load_date ORDER BY feed_seq DESC) = 1
    UNION ALL
    SELECT customer_id, city, segment, NULL, customer_key
    FROM stored_customers
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_key DESC) = 1
),
versions AS (
    SELECT *, lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date NULLS FIRST) AS replaced_on
    FROM (
        SELECT * FROM timeline
        QUALIFY [city, segment] IS DISTINCT FROM
            lag([city, segment]) OVER (PARTITION BY customer_id ORDER BY load_date NULLS FIRST)
    )
)
SELECT stored_customers.* REPLACE (
    coalesce(replaced_on, expiry_date) AS expiry_date, is_current AND replaced_on IS NULL AS is_current
)
FROM stored_customers LEFT JOIN versions USING (customer_key)
UNION ALL
SELECT (SELECT greatest(max(customer_key), 0) FROM stored_customers)
        + row_number() OVER (ORDER BY load_date, customer_id NULLS FIRST),
    customer_id, city, segment, load_date, replaced_on, replaced_on IS NULL
FROM versions
WHERE load_date IS NOT NULL
