-- Orders and revenue per day and region from enriched orders.
WITH l AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) = 1), c AS (SELECT * FROM shop_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1), s AS (SELECT order_id, customer_id, order_ts, lower(status) AS status, amount, updated_at, ingested_at FROM l WHERE status IS NOT NULL AND status <> 'returned')
SELECT date_trunc('day', s.order_ts) AS bucket, c.region, COUNT(*) AS orders, SUM(s.amount) AS revenue
FROM s JOIN c USING (customer_id) GROUP BY 1, 2
