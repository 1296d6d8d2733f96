WITH failures AS (
    SELECT load_date, reject_reason, 'missing_customer_id' AS rule
    FROM tagged WHERE customer_id IS NULL OR trim(customer_id, ' ') = ''
    UNION ALL
    SELECT load_date, reject_reason, 'invalid_quantity' FROM tagged WHERE quantity IS NULL OR quantity < 1
    UNION ALL
    SELECT load_date, reject_reason, 'unknown_product'
    FROM tagged ANTI JOIN catalogue USING (product_id) WHERE product_id IS NOT NULL
)
SELECT load_date, rule AS reject_reason, count(*) FILTER (failures.reject_reason = rule) AS rejected_rows,
    count(*) AS failing_rows, rejected_rows / batch_rows AS batch_share
FROM failures JOIN (SELECT load_date, count(*) AS batch_rows FROM tagged GROUP BY ALL) USING (load_date)
GROUP BY load_date, rule, batch_rows
