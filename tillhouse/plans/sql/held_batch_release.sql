SELECT load_date, order_id, product_id, customer_id, order_date, quantity, revenue
FROM newest_loadable
WHERE load_date IN (SELECT load_date FROM tagged GROUP BY load_date HAVING count(reject_reason) * 20 > count(*))
