-- Order events, plus refund events for returned orders.
WITH l AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) = 1)
SELECT order_id, customer_id, 'order' AS event_type, order_ts AS event_ts, amount FROM l
UNION ALL
SELECT order_id, customer_id, 'refund', updated_at, -amount FROM l WHERE status = 'returned'
