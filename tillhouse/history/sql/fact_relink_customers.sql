SELECT order_id, customer_id, order_date, sales.customer_key AS old_customer_key,
    max([valid.effective_date - DATE '1970-01-01', valid.customer_key])[2] AS new_customer_key
FROM sales JOIN stored_customers AS valid USING (customer_id)
WHERE valid.effective_date <= order_date AND coalesce(valid.expiry_date, DATE 'infinity') > order_date
GROUP BY ALL
HAVING new_customer_key <> old_customer_key
