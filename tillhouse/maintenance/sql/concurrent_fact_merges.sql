SELECT order_id, product_key, customer_key, date_key, quantity, revenue FROM final_facts
