-- Traded notional per segment (from each user's earliest export), year and month.
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM trades),
a AS (SELECT DISTINCT * FROM brokerage_accounts),
u AS (SELECT user_id, segment FROM brokerage_users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY exported_at) = 1)
SELECT u.segment, year(t.trade_date)::INTEGER AS year, month(t.trade_date)::INTEGER AS month, COUNT(*) AS trades,
       SUM(t.notional)::DECIMAL(28,2) AS notional
FROM t JOIN a USING (account_id) JOIN u ON u.user_id = a.user_id GROUP BY 1, 2, 3
