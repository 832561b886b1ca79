-- The 25 customers with the highest spend.
WITH l AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) = 1), s AS (SELECT order_id, customer_id, order_ts, lower(status) AS status, amount, updated_at, ingested_at FROM l WHERE status IS NOT NULL AND status <> 'returned')
SELECT customer_id, COUNT(*) AS orders, SUM(amount) AS spend FROM s GROUP BY 1
ORDER BY spend DESC NULLS LAST, customer_id LIMIT 25
