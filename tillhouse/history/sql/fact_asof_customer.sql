WITH feed AS (
    SELECT * FROM customer_feed QUALIFY row_number() OVER (PARTITION BY customer_id, load_date ORDER BY feed_seq DESC) = 1
)
SELECT order_id, customer_id, order_date, city, segment, feed.load_date AS version_date,
    coalesce(feed.load_date > order_date, false) AS asof_fallback
FROM newest_loadable LEFT JOIN feed USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY asof_fallback, abs(feed.load_date - order_date)) = 1
