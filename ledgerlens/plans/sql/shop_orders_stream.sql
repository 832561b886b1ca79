-- Staged raw order rows joined to each customer's latest row (the batch equivalent of the stream).
WITH c AS (SELECT * FROM shop_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)
SELECT o.order_id, o.customer_id, o.order_ts, lower(o.status) AS status, o.amount, o.updated_at, o.ingested_at, c.name, c.region
FROM shop_orders o JOIN c USING (customer_id) WHERE o.status IS NOT NULL AND o.status <> 'returned'
