WITH lags AS (
    SELECT DISTINCT feed_seq, date_trunc('week', received_at)::DATE AS week_start,
        (received_at::DATE - order_date)::INT AS lag
    FROM raw_orders
    WHERE order_date IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY lag) AS place, count(*) OVER (PARTITION BY week_start) AS n
    FROM lags
)
SELECT week_start, count(*) AS deliveries, count(*) FILTER (lag < 0) AS future_dated, count(*) FILTER (lag > 1) AS late,
    min(lag) FILTER (place * 100 >= n * 50) AS p50_lag, min(lag) FILTER (place * 100 >= n * 95) AS p95_lag,
    min(lag) FILTER (place * 100 >= n * 99) AS p99_lag, max(lag) AS max_lag
FROM ranked
GROUP BY ALL
