-- Raw order rows with a present, not exactly 'returned' status, lower-cased.
SELECT order_id, customer_id, order_ts, lower(status) AS status, amount, updated_at, ingested_at
FROM shop_orders WHERE status IS NOT NULL AND status <> 'returned'
