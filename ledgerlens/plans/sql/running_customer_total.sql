-- Cumulative spend per customer in order-time order; peers share a total.
WITH l AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) = 1)
SELECT order_id, customer_id, order_ts, amount,
       SUM(amount) OVER (PARTITION BY customer_id ORDER BY order_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM l
