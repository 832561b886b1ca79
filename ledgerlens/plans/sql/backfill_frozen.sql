-- History rows (no orders column) for frozen days, fresh rows for the rest.
WITH l AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) = 1), c AS (SELECT * FROM shop_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1), s AS (SELECT order_id, customer_id, order_ts, lower(status) AS status, amount, updated_at, ingested_at FROM l WHERE status IS NOT NULL AND status <> 'returned'), o AS (SELECT * FROM shop_orders WHERE ingested_at < TIMESTAMP '2025-03-01' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) = 1), oc AS (SELECT * FROM shop_customers WHERE updated_at < TIMESTAMP '2025-03-01' QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1), os AS (SELECT order_id, customer_id, order_ts, lower(status) AS status, amount FROM o WHERE status IS NOT NULL AND status <> 'returned'),
r1 AS (SELECT CAST(os.order_ts AS DATE) AS order_date, oc.region, SUM(os.amount) AS revenue
       FROM os JOIN oc USING (customer_id) GROUP BY 1, 2),
r2 AS (SELECT CAST(s.order_ts AS DATE) AS order_date, c.region, SUM(s.amount) AS revenue, COUNT(*) AS orders
       FROM s JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT order_date, region, revenue, NULL::BIGINT AS orders, true AS is_frozen FROM r1 WHERE order_date < DATE '2025-02-15'
UNION ALL
SELECT order_date, region, revenue, orders, false FROM r2 WHERE order_date >= DATE '2025-02-15'
