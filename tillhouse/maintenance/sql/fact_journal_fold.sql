SELECT order_id, product_key, customer_key, date_key, quantity, revenue,
    coalesce(load_date <= DATE '2026-01-04', true) AS in_base
FROM final_facts
