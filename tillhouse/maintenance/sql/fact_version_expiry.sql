WITH versions AS (
    SELECT (row_number() OVER (ORDER BY load_date NULLS FIRST) - 1)::INT AS version_no, load_date,
        row_number() OVER (ORDER BY load_date DESC NULLS LAST) <= 3 AS retained
    FROM (SELECT load_date FROM fact_batches UNION SELECT NULL)
),
held AS (
    SELECT version_no, f.* EXCLUDE (load_date)
    FROM versions v JOIN fact_versions f ON retained AND (f.load_date IS NULL OR f.load_date <= v.load_date)
    QUALIFY row_number() OVER (PARTITION BY version_no, order_id ORDER BY f.load_date DESC NULLS LAST) = 1
)
SELECT version_no, load_date, retained, if(retained, count(order_id), NULL) AS row_count,
    sum(quantity)::BIGINT AS quantity, sum(revenue) AS revenue
FROM versions LEFT JOIN held USING (version_no) GROUP BY version_no, load_date, retained
