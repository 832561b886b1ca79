-- Per ticker and month trade statistics; top 100 by notional.
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM trades)
SELECT upper(trim(ticker)) AS ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month, COUNT(*) AS trades,
       SUM(notional)::DECIMAL(28,2) AS notional, AVG(notional)::DOUBLE AS avg_notional,
       quantile_disc(notional::DOUBLE, 0.95) AS p95_notional
FROM t GROUP BY 1, 2 ORDER BY notional DESC, ticker, month LIMIT 100
