SELECT order_id, product_key, customer_key, date_key, quantity, revenue,
    year(calendar_date)::INT AS year, month(calendar_date)::INT AS month
FROM final_facts LEFT JOIN stored_dates USING (date_key)
