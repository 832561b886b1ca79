-- Declared keys tested against the data.
WITH v AS (
  SELECT 'shop_customers' AS table_name, 'PRIMARY KEY' AS constraint_type, 'customer_id' AS column_name,
         (SELECT COUNT(*) FROM (SELECT customer_id FROM shop_customers GROUP BY 1 HAVING COUNT(*) > 1)) AS violations
  UNION ALL SELECT 'trades', 'PRIMARY KEY', 'trade_id', (SELECT COUNT(*) FROM (SELECT trade_id FROM trades GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'brokerage_accounts', 'PRIMARY KEY', 'account_id', (SELECT COUNT(*) FROM (SELECT account_id FROM brokerage_accounts GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'brokerage_users', 'PRIMARY KEY', 'user_id', (SELECT COUNT(*) FROM (SELECT user_id FROM brokerage_users GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'shop_orders', 'FOREIGN KEY', 'customer_id',
    (SELECT COUNT(*) FROM shop_orders o WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'trades', 'FOREIGN KEY', 'account_id',
    (SELECT COUNT(*) FROM trades WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM brokerage_accounts WHERE account_id IS NOT NULL))
  UNION ALL SELECT 'brokerage_accounts', 'FOREIGN KEY', 'user_id',
    (SELECT COUNT(*) FROM brokerage_accounts WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM brokerage_users WHERE user_id IS NOT NULL))
  UNION ALL SELECT 'shop_customers', 'NOT NULL', 'customer_id', (SELECT COUNT(*) FROM shop_customers WHERE customer_id IS NULL)
  UNION ALL SELECT 'trades', 'NOT NULL', 'trade_id', (SELECT COUNT(*) FROM trades WHERE trade_id IS NULL)
  UNION ALL SELECT 'brokerage_accounts', 'NOT NULL', 'account_id', (SELECT COUNT(*) FROM brokerage_accounts WHERE account_id IS NULL)
  UNION ALL SELECT 'brokerage_users', 'NOT NULL', 'user_id', (SELECT COUNT(*) FROM brokerage_users WHERE user_id IS NULL)
  UNION ALL SELECT 'shop_orders', 'NOT NULL', 'customer_id', (SELECT COUNT(*) FROM shop_orders WHERE customer_id IS NULL)
  UNION ALL SELECT 'trades', 'NOT NULL', 'account_id', (SELECT COUNT(*) FROM trades WHERE account_id IS NULL)
  UNION ALL SELECT 'brokerage_accounts', 'NOT NULL', 'user_id', (SELECT COUNT(*) FROM brokerage_accounts WHERE user_id IS NULL))
SELECT *, violations = 0 AS passed, violations <> 0 AS demote FROM v
