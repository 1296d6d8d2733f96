SELECT product_key, revenue_cents, row_number() OVER ranking AS position,
    sum(revenue_cents) OVER ranking / sum(revenue_cents) OVER () AS cumulative_share,
    CASE
        WHEN (sum(revenue_cents) OVER ranking - revenue_cents) * 100 < sum(revenue_cents) OVER () * 80 THEN 'A'
        WHEN (sum(revenue_cents) OVER ranking - revenue_cents) * 100 < sum(revenue_cents) OVER () * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (SELECT product_key, sum(cents)::BIGINT AS revenue_cents FROM sales GROUP BY ALL HAVING revenue_cents > 0)
WINDOW ranking AS (ORDER BY revenue_cents DESC, product_key)
