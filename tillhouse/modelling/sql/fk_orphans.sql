SELECT dimension, missing_key, count(*) AS fact_rows, min(order_id) AS first_order_id, sum(revenue) AS revenue
FROM (
    SELECT 'product' AS dimension, product_key AS missing_key, *
    FROM stored_facts ANTI JOIN stored_products USING (product_key)
    UNION ALL
    SELECT 'customer', customer_key, * FROM stored_facts ANTI JOIN stored_customers USING (customer_key)
    UNION ALL
    SELECT 'date', date_key, * FROM stored_facts ANTI JOIN stored_dates USING (date_key)
)
GROUP BY ALL
