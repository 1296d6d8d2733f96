-- Terms that the SQL definitions of the jobs have in common.
WITH RECURSIVE
catalogue AS (
    SELECT product_id, product_name, category, unit_price
    FROM raw_products
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY feed_seq DESC) = 1
),
tagged AS (
    SELECT *, received_at::DATE AS load_date,
        CASE
            WHEN customer_id IS NULL OR trim(customer_id, ' ') = '' THEN 'missing_customer_id'
            WHEN quantity IS NULL OR quantity < 1 THEN 'invalid_quantity'
            WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM catalogue) THEN 'unknown_product'
        END AS reject_reason
    FROM raw_orders
),
clean AS (SELECT * FROM tagged WHERE reject_reason IS NULL),
loadable AS (
    SELECT clean.*, quantity * unit_price AS revenue
    FROM clean JOIN catalogue USING (product_id)
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
),
newest_loadable AS (
    SELECT * FROM loadable QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_seq DESC) = 1
),
daily_marks AS (
    SELECT days.load_date,
        greatest(0, max(earlier.order_id) FILTER (earlier.load_date < days.load_date)) AS mark_before,
        greatest(0, max(earlier.order_id)) AS mark_after
    FROM (SELECT DISTINCT load_date FROM tagged) AS days
    LEFT JOIN (SELECT load_date, max(order_id) AS order_id FROM clean GROUP BY ALL) AS earlier
        ON earlier.load_date <= days.load_date
    GROUP BY ALL
),
product_members AS (SELECT row_number() OVER (ORDER BY product_id) AS product_key, * FROM catalogue),
pair_members AS (
    SELECT row_number() OVER (ORDER BY customer_id, city NULLS FIRST) AS customer_key, *
    FROM (SELECT DISTINCT customer_id, customer_city AS city FROM clean)
),
date_members AS (
    SELECT row_number() OVER (ORDER BY order_date NULLS FIRST) AS date_key, *
    FROM (SELECT DISTINCT order_date FROM clean)
),

-- The stored facts with what their keys point at.
sales AS (
    SELECT f.*, p.product_id, p.product_name, p.category, p.product_key IS NOT NULL AS has_product,
        c.customer_id, c.city, c.segment, c.effective_date,
        calendar_date AS order_date, year(calendar_date)::INT AS year, month(calendar_date)::INT AS month,
        CASE WHEN isfinite(revenue) THEN round(revenue * 100)::BIGINT ELSE 0 END AS cents
    FROM stored_facts AS f
    LEFT JOIN stored_products AS p ON p.product_key = f.product_key
    LEFT JOIN stored_customers AS c ON c.customer_key = f.customer_key
    LEFT JOIN stored_dates AS d ON d.date_key = f.date_key
),
category_sales AS (SELECT * FROM sales WHERE has_product AND order_date IS NOT NULL),
customer_sales AS (SELECT * FROM sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),

-- Every row that an order has had: the stored one (no load_date), and the winner of each batch.
fact_versions AS (
    SELECT *, CASE WHEN isfinite(revenue) THEN round(revenue * 100)::BIGINT ELSE 0 END AS cents
    FROM (
        SELECT * FROM fact_batches
        QUALIFY row_number() OVER (PARTITION BY order_id, load_date ORDER BY feed_seq DESC) = 1
        UNION ALL BY NAME
        SELECT * FROM stored_facts
    )
),
final_facts AS (
    SELECT * FROM fact_versions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC NULLS LAST) = 1
),

-- The data lines of the CSV files; fields is null where the quoting is broken.
csv_fields AS (
    SELECT kind, file_name,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
            list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            )
        END AS fields
    FROM (SELECT 'order' AS kind, * FROM order_csv_lines UNION ALL SELECT 'product', * FROM product_csv_lines)
    WHERE line_no > 1 AND line_text <> ''
),
csv_orders AS (
    SELECT file_name,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS order_id,
        f[2] AS customer_id, f[3] AS customer_city, f[4] AS product_id,
        CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS INT) END AS quantity,
        CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[6] >= '0001'
            THEN try_cast(f[6] AS DATE) END AS order_date,
        CASE
            WHEN f IS NULL THEN 'malformed_line'
            WHEN f[1] IS NOT NULL AND order_id IS NULL THEN 'malformed_order_id'
            WHEN f[5] IS NOT NULL AND quantity IS NULL THEN 'malformed_quantity'
            WHEN f[6] IS NOT NULL AND order_date IS NULL THEN 'malformed_order_date'
        END AS parse_error
    FROM (SELECT file_name, CASE WHEN len(fields) = 6 THEN fields END AS f FROM csv_fields WHERE kind = 'order')
),
csv_products AS (
    SELECT f[1] AS product_id, f[2] AS product_name, f[3] AS category,
        CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(f[4] AS DOUBLE) END AS unit_price,
        CASE
            WHEN f IS NULL THEN 'malformed_line'
            WHEN f[4] IS NOT NULL AND unit_price IS NULL THEN 'malformed_unit_price'
        END AS parse_error
    FROM (SELECT CASE WHEN len(fields) = 4 THEN fields END AS f FROM csv_fields WHERE kind = 'product')
)
