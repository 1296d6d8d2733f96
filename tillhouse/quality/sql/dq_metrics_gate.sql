SELECT load_date, count(*) AS total_rows, count(*) - count(reject_reason) AS clean_rows,
    count(reject_reason) AS rejected_rows, rejected_rows / total_rows AS rejection_rate,
    rejected_rows * 20 > total_rows AS alert
FROM tagged
GROUP BY load_date
