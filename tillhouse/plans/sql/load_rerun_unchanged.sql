WITH runs AS (
    SELECT unnest([1, 2, 3]) AS run_no, unnest([0, mark, mark]) AS mark_before, mark AS mark_after,
        unnest([DATE 'infinity', DATE 'infinity', DATE '2026-04-01']) AS sees_until
    FROM (SELECT greatest(max(order_id), 0) AS mark FROM clean)
)
SELECT run_no, mark_before, count(order_id) AS new_rows, count(order_id) - count(reject_reason) AS clean_rows,
    count(reject_reason) AS rejected_rows, (SELECT count(*) FROM newest_loadable WHERE order_id > 0) AS fact_rows,
    mark_after, count(order_id) = 0 AS up_to_date
FROM runs LEFT JOIN tagged ON order_id > mark_before AND load_date < sees_until
GROUP BY run_no, mark_before, mark_after
