SELECT category, count(*) AS orders, sum(quantity)::BIGINT AS quantity, sum(cents)::BIGINT AS revenue_cents
FROM final_facts JOIN stored_products USING (product_key)
GROUP BY ALL
