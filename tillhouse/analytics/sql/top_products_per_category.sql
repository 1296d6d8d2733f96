SELECT year, category,
    (row_number() OVER (PARTITION BY year, category ORDER BY sum(cents) DESC, product_key))::INT AS position,
    product_key, product_id, sum(quantity)::BIGINT AS quantity, sum(cents)::BIGINT AS revenue_cents
FROM category_sales
GROUP BY year, category, product_key, product_id
QUALIFY position <= 10
