SELECT order_id, product_key, customer_key, date_key, quantity, revenue
FROM fact_versions
WHERE load_date IS NULL OR load_date <= DATE '2026-01-03'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC NULLS LAST) = 1
