WITH joined AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customer_sales
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention, sum(revenue) AS revenue
FROM customer_sales JOIN joined USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
