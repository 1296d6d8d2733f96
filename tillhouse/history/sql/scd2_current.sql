SELECT * FROM stored_customers
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_key DESC) = 1
