SELECT load_date, order_id, if(old_quantity IS NULL, 'insert', 'update') AS change_type, * EXCLUDE (load_date, order_id)
FROM (
    SELECT load_date, order_id, lag(product_key) OVER life AS old_product_key,
        lag(customer_key) OVER life AS old_customer_key, lag(date_key) OVER life AS old_date_key,
        lag(quantity) OVER life AS old_quantity, lag(revenue) OVER life AS old_revenue,
        product_key AS new_product_key, customer_key AS new_customer_key, date_key AS new_date_key,
        quantity AS new_quantity, revenue AS new_revenue
    FROM fact_versions
    WINDOW life AS (PARTITION BY order_id ORDER BY load_date NULLS FIRST)
)
WHERE load_date IS NOT NULL
    AND row(old_product_key, old_customer_key, old_date_key, old_quantity, old_revenue)
        IS DISTINCT FROM row(new_product_key, new_customer_key, new_date_key, new_quantity, new_revenue)
