SELECT batch AS load_date, category, count(*) AS orders, sum(quantity)::BIGINT AS quantity,
    sum(cents)::BIGINT AS revenue_cents
FROM (
    SELECT batch, product_key, quantity, cents
    FROM (SELECT DISTINCT load_date AS batch FROM fact_batches)
    JOIN fact_versions ON load_date IS NULL OR load_date <= batch
    QUALIFY row_number() OVER (PARTITION BY batch, order_id ORDER BY load_date DESC NULLS LAST) = 1
)
JOIN stored_products USING (product_key)
GROUP BY ALL
