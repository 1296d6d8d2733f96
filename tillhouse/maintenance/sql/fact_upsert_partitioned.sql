SELECT year(calendar_date)::INT AS year, month(calendar_date)::INT AS month,
    count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
    (sum(quantity) FILTER (is_after))::BIGINT AS quantity, sum(revenue) FILTER (is_after) AS revenue,
    bool_or(order_id IN (SELECT order_id FROM fact_batches)) AS touched
FROM (SELECT *, false AS is_after FROM stored_facts UNION ALL BY NAME SELECT *, true AS is_after FROM final_facts)
LEFT JOIN stored_dates USING (date_key)
GROUP BY ALL
