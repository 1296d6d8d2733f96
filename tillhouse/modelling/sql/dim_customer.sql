SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id,
    first(customer_city ORDER BY order_date DESC NULLS LAST, feed_seq DESC) AS city,
    count(DISTINCT customer_city) AS cities_seen
FROM clean
GROUP BY customer_id
