-- Net cash per account and T+2 business-day settlement date.
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM trades),
v AS (SELECT *, upper(trim(side)) AS s, isodow(trade_date) AS dw FROM t WHERE upper(trim(side)) IN ('BUY', 'SELL')),
d AS (SELECT *, CAST(trade_date - GREATEST(dw - 5, 0) * INTERVAL 1 DAY + (2 + 2 * floor((LEAST(dw - 1, 4) + 2) / 5))::INTEGER * INTERVAL 1 DAY AS DATE) AS settle_date FROM v)
SELECT account_id, settle_date, COUNT(*) AS trades,
       SUM(CASE WHEN s = 'SELL' THEN notional ELSE -notional END - COALESCE(commission, 0))::DECIMAL(28,2) AS net_cash
FROM d GROUP BY 1, 2
