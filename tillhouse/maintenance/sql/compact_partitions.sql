SELECT year(calendar_date)::INT AS year, month(calendar_date)::INT AS month, count(*) AS row_count,
    count(DISTINCT order_id) AS distinct_orders, sum(quantity)::BIGINT AS quantity, sum(revenue) AS revenue
FROM (SELECT * FROM stored_facts UNION ALL BY NAME SELECT * FROM fact_batches) LEFT JOIN stored_dates USING (date_key)
GROUP BY ALL
