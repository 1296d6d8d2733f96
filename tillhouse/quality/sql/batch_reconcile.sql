WITH fates AS (
    SELECT load_date,
        CASE
            WHEN reject_reason IS NOT NULL THEN 'rejected'
            WHEN order_id IS NULL THEN 'no_id'
            WHEN product_id IS NULL THEN 'no_product'
            WHEN order_date IS NULL THEN 'no_date'
        END AS fate
    FROM tagged
    WHERE fate IS NOT NULL
    UNION ALL
    SELECT load_date, if(row_number() OVER (PARTITION BY order_id ORDER BY feed_seq DESC) = 1, 'loaded', 'superseded')
    FROM loadable
)
SELECT load_date, count(*) AS read_rows, count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'no_id') AS no_id_rows, count(*) FILTER (fate = 'no_product') AS no_product_rows,
    count(*) FILTER (fate = 'no_date') AS no_date_rows, count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'loaded') AS loaded_rows
FROM fates
GROUP BY ALL
