SELECT category, sum(revenue) AS total_revenue FROM sales WHERE has_product GROUP BY ALL
