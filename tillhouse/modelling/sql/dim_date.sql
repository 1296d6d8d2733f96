SELECT date_key, order_date AS date, year(order_date)::INT AS year, month(order_date)::INT AS month,
    day(order_date)::INT AS day
FROM date_members
