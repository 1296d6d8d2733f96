SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue_cents) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days, count(*) AS orders,
        sum(cents)::BIGINT AS revenue_cents
    FROM customer_sales
    GROUP BY customer_id
)
