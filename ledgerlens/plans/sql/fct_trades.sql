-- Trades with date, security and account keys and signed quantity and cash.
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM trades),
d AS (SELECT DISTINCT full_date, CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key
      FROM (SELECT price_date AS full_date FROM daily_prices UNION SELECT trade_date FROM trades) WHERE full_date IS NOT NULL),
s AS (SELECT ticker, row_number() OVER (ORDER BY ticker) AS security_key FROM (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM daily_prices)),
u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_key FROM (SELECT DISTINCT user_id FROM brokerage_users)),
a AS (SELECT account_id, row_number() OVER (ORDER BY account_id) AS account_key
      FROM (SELECT DISTINCT a.account_id FROM brokerage_accounts a JOIN u USING (user_id)))
SELECT t.trade_id, d.date_key, s.security_key, a.account_key, t.side, t.quantity, t.price,
       CASE WHEN t.side = 'BUY' THEN t.quantity ELSE -t.quantity END AS signed_quantity,
       CASE WHEN t.side = 'BUY' THEN -t.notional ELSE t.notional END AS signed_notional, t.commission
FROM t JOIN d ON d.full_date = t.trade_date JOIN s ON s.ticker = upper(trim(t.ticker)) JOIN a ON a.account_id = t.account_id
