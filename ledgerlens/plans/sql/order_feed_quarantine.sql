-- Every rule that a distinct row of the order feed breaks, with the value that broke it.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
s AS (SELECT *, lower(regexp_replace(status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS plain FROM o)
SELECT order_id, updated_at, 'amount_missing' AS rule, NULL::VARCHAR AS value FROM s WHERE amount IS NULL
UNION ALL SELECT order_id, updated_at, 'amount_negative', amount::VARCHAR FROM s WHERE amount < 0
UNION ALL SELECT order_id, updated_at, 'status_unknown', status FROM s
  WHERE plain IS NULL OR plain NOT IN ('pending', 'shipped', 'delivered', 'returned', 'cancelled')
UNION ALL SELECT order_id, updated_at, 'customer_unknown', customer_id::VARCHAR FROM s
  WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = s.customer_id)
UNION ALL SELECT order_id, updated_at, 'updated_before_order', strftime(order_ts, '%Y-%m-%d %H:%M:%S') FROM s WHERE updated_at < order_ts
