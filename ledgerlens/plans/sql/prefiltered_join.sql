-- April 2025 trades joined to distinct MARGIN account rows.
WITH a AS (SELECT DISTINCT account_id, account_type FROM brokerage_accounts WHERE account_type = 'MARGIN')
SELECT t.trade_id, t.account_id, a.account_type, t.trade_date, t.notional
FROM trades t JOIN a USING (account_id) WHERE t.trade_date >= DATE '2025-04-01' AND t.trade_date < DATE '2025-05-01'
