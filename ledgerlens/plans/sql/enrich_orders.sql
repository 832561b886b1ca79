-- Latest staged orders joined to each customer's latest row.
WITH l AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) = 1), c AS (SELECT * FROM shop_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1), s AS (SELECT order_id, customer_id, order_ts, lower(status) AS status, amount, updated_at, ingested_at FROM l WHERE status IS NOT NULL AND status <> 'returned')
SELECT s.order_id, s.customer_id, s.order_ts, s.status, s.amount, c.name, c.region FROM s JOIN c USING (customer_id)
