-- Portfolio P&L per account and ticker over trades with a priced ticker and a known user.
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM trades), lc AS (SELECT upper(trim(ticker)) AS ticker, arg_max(close, (price_date, ingested_at)) AS latest_close FROM daily_prices WHERE close IS NOT NULL GROUP BY 1),
ok_acc AS (SELECT DISTINCT account_id FROM brokerage_accounts WHERE user_id IN (SELECT user_id FROM brokerage_users)),
v AS (SELECT *, upper(trim(ticker)) AS tk FROM t
      WHERE upper(trim(ticker)) IN (SELECT upper(trim(ticker)) FROM daily_prices) AND account_id IN (SELECT account_id FROM ok_acc)),
p AS (SELECT account_id, tk AS ticker, SUM(CASE WHEN side = 'BUY' THEN quantity ELSE -quantity END) AS net_quantity,
             SUM(CASE WHEN side = 'BUY' THEN -notional ELSE notional END)::DECIMAL(28,2) AS net_cash,
             SUM(commission)::DECIMAL(28,2) AS total_commission, COUNT(*) AS trade_count
      FROM v GROUP BY 1, 2 HAVING SUM(CASE WHEN side = 'BUY' THEN quantity ELSE -quantity END) <> 0)
SELECT p.*, lc.latest_close, p.net_quantity * lc.latest_close AS market_value,
       p.net_cash::DOUBLE + p.net_quantity * lc.latest_close AS pnl
FROM p LEFT JOIN lc USING (ticker)
