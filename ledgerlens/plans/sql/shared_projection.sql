-- Shareable columns of latest orders with a positive amount.
WITH l AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) = 1)
SELECT order_id, order_ts, status, amount FROM l WHERE amount > 0
