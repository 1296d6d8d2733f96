WITH RECURSIVE lines AS (SELECT DISTINCT customer_key, date_key, product_key FROM stored_facts),
all_baskets AS (SELECT count(DISTINCT (customer_key, date_key)) AS n FROM lines),
common_lines AS (
    SELECT lines.* FROM lines, all_baskets QUALIFY count(*) OVER (PARTITION BY product_key) >= greatest(3, n / 1000)
),
subsets AS (
    SELECT customer_key, date_key, [product_key] AS members FROM common_lines
    UNION ALL
    SELECT customer_key, date_key, list_append(members, product_key)
    FROM subsets JOIN common_lines USING (customer_key, date_key)
    WHERE product_key > members[-1] AND len(members) < 4
)
SELECT array_to_string(members, ',') AS product_keys, len(members)::INT AS set_size, count(*) AS baskets,
    count(*) / n AS support
FROM subsets, all_baskets
WHERE len(members) > 1
GROUP BY members, n
HAVING count(*) >= 3 AND count(*) * 1000 >= n
