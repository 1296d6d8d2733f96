SELECT snapshot_date, city, segment, count(*) AS customers
FROM (
    SELECT *
    FROM (SELECT last_day(DATE '2024-01-01' + to_months(range::INT)) AS snapshot_date FROM range(24))
    JOIN stored_customers ON effective_date <= snapshot_date AND coalesce(expiry_date, DATE 'infinity') > snapshot_date
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY effective_date DESC, customer_key DESC) = 1
)
GROUP BY ALL
