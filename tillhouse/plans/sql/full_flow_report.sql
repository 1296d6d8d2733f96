WITH runs(run_no, run_date, seen_before) AS (
    VALUES (1, DATE '2026-03-01', DATE '2026-03-01'), (2, DATE '2026-05-01', DATE '2026-05-01'),
        (3, DATE '2026-07-01', 'infinity'::DATE)
),
marks AS (
    SELECT run_no + 1 AS run_no, max(order_id) AS mark FROM runs JOIN clean ON load_date < seen_before GROUP BY ALL
),
taken AS (
    SELECT * FROM runs LEFT JOIN marks USING (run_no) JOIN tagged ON load_date < seen_before AND order_id > greatest(mark, 0)
),
facts AS (
    SELECT * FROM taken JOIN catalogue USING (product_id) WHERE reject_reason IS NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_seq DESC) = 1
),
cities AS (
    SELECT * FROM facts QUALIFY row_number() OVER (PARTITION BY customer_id, run_no ORDER BY order_id DESC) = 1
),
versions AS (
    SELECT customer_id, run_no FROM cities WINDOW timeline AS (PARTITION BY customer_id ORDER BY run_no)
    QUALIFY row_number() OVER timeline = 1 OR customer_city IS DISTINCT FROM lag(customer_city) OVER timeline
),
linked AS (
    SELECT *, (SELECT min(v.run_no) FROM versions v WHERE v.customer_id = f.customer_id AND v.run_no > f.run_no) AS expired_in
    FROM facts f
)
SELECT r.run_date, category, count(*) AS orders, count(*) FILTER (expired_in <= r.run_no) AS history_orders,
    sum(quantity * unit_price) AS total_revenue,
    (SELECT count(*) FROM versions v WHERE v.run_no <= r.run_no) AS customer_versions,
    (SELECT avg((reject_reason IS NOT NULL)::INT) FROM taken t WHERE t.run_no = r.run_no) AS rejection_rate
FROM runs r JOIN linked f ON f.run_no <= r.run_no
GROUP BY r.run_no, r.run_date, category
