WITH compared AS (
    SELECT load_date, row(product_key, customer_key, date_key, quantity, revenue) AS content,
        lag(content) OVER (PARTITION BY order_id ORDER BY load_date) AS earlier
    FROM fact_versions
    WHERE load_date IS NOT NULL
),
first_attempts AS (
    SELECT load_date, 1 AS attempt, count(*) FILTER (earlier IS NULL) AS inserted,
        count(*) FILTER (earlier IS NOT NULL AND earlier IS DISTINCT FROM content) AS updated,
        count(*) FILTER (earlier IS NOT DISTINCT FROM content) AS unchanged,
        (sum(inserted) OVER (ORDER BY load_date))::BIGINT AS table_rows
    FROM compared
    GROUP BY load_date
)
SELECT * FROM first_attempts
UNION ALL
SELECT load_date, 2, 0, 0, inserted + updated + unchanged, table_rows FROM first_attempts
