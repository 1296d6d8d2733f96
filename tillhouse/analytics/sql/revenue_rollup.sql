SELECT CASE grouping(category, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'category' ELSE 'total' END
        AS level,
    category, year, month, count(*) AS orders, count(DISTINCT product_key) AS products,
    sum(quantity)::BIGINT AS quantity, sum(revenue) AS revenue
FROM category_sales
GROUP BY ROLLUP (category, year, month)
HAVING count(*) > 0
