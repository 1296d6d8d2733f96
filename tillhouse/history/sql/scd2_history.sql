SELECT *, if(expiry_date < effective_date, 0, expiry_date - effective_date)::INT AS days_valid
FROM stored_customers WHERE NOT is_current
