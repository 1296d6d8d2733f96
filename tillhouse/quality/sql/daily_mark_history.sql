SELECT load_date, mark_before, mark_after, count(*) FILTER (order_id > mark_before) AS new_rows,
    count(*) FILTER (order_id <= mark_before) AS skipped_rows, count(*) FILTER (order_id IS NULL) AS null_id_rows
FROM tagged JOIN daily_marks USING (load_date)
GROUP BY ALL
