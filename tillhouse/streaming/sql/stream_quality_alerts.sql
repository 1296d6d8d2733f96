SELECT date_trunc('hour', received_at) - to_hours(range) AS window_start, count(*) AS total_rows,
    count(reject_reason) AS rejected_rows, rejected_rows / total_rows AS rejection_rate,
    rejected_rows * 20 > total_rows AS alert
FROM tagged, range(6)
GROUP BY window_start
