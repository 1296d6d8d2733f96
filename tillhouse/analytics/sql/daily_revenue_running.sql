WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM category_sales
),
series AS (
    SELECT grid.category, grid.order_date, coalesce(sum(cents), 0)::BIGINT AS revenue_cents
    FROM (SELECT * FROM days, (SELECT DISTINCT category FROM category_sales)) AS grid
    LEFT JOIN category_sales AS s ON s.category IS NOT DISTINCT FROM grid.category AND s.order_date = grid.order_date
    GROUP BY ALL
)
SELECT *,
    (sum(revenue_cents) OVER (PARTITION BY category ORDER BY order_date ROWS 6 PRECEDING))::BIGINT AS week_cents,
    (sum(revenue_cents) OVER (PARTITION BY category, year(order_date) ORDER BY order_date))::BIGINT AS year_to_date_cents
FROM series
