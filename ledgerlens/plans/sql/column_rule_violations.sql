-- Not-null and accepted-value rule violations on the order feed.
SELECT 'not_null' AS rule, 'status' AS column_name, COUNT(*) FILTER (WHERE status IS NULL) AS violations FROM shop_orders
UNION ALL SELECT 'not_null', 'amount', COUNT(*) FILTER (WHERE amount IS NULL) FROM shop_orders
UNION ALL SELECT 'accepted_values', 'status',
  COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('pending', 'shipped', 'delivered', 'returned', 'cancelled')) FROM shop_orders
