-- Lifetime value per customer from staged latest orders.
WITH l AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) = 1), s AS (SELECT order_id, customer_id, order_ts, lower(status) AS status, amount, updated_at, ingested_at FROM l WHERE status IS NOT NULL AND status <> 'returned')
SELECT customer_id, COUNT(*) AS order_count, SUM(amount) AS lifetime_value, MAX(order_ts) AS last_order_ts FROM s GROUP BY 1
