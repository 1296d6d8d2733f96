SELECT year, month, category, count(*) AS orders, sum(quantity)::BIGINT AS quantity, sum(revenue) AS revenue
FROM category_sales
WHERE order_date BETWEEN DATE '2025-10-15' AND DATE '2025-12-24'
GROUP BY ALL
