WITH days AS (SELECT load_date, count(*) AS total, count(reject_reason) AS rejected FROM tagged GROUP BY ALL)
SELECT today.load_date, today.rejected / today.total AS rejection_rate,
    sum(earlier.rejected) / sum(earlier.total) AS baseline_rate,
    coalesce(today.rejected * sum(earlier.total) > 2 * sum(earlier.rejected) * today.total, false) AS spike
FROM days AS today LEFT JOIN days AS earlier ON today.load_date - earlier.load_date BETWEEN 1 AND 14
GROUP BY today.load_date, today.rejected, today.total
