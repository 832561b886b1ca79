-- Average-cost P&L per account and ticker over BUY and SELL trades.
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM trades), lc AS (SELECT upper(trim(ticker)) AS ticker, arg_max(close, (price_date, ingested_at)) AS latest_close FROM daily_prices WHERE close IS NOT NULL GROUP BY 1),
v AS (SELECT account_id, upper(trim(ticker)) AS ticker, upper(trim(side)) AS s, quantity, notional, commission FROM t
      WHERE upper(trim(side)) IN ('BUY', 'SELL')),
a AS (SELECT account_id, ticker,
        COALESCE(SUM(quantity) FILTER (WHERE s = 'BUY'), 0) AS bought, COALESCE(SUM(quantity) FILTER (WHERE s = 'SELL'), 0) AS sold,
        (SUM(notional) FILTER (WHERE s = 'BUY'))::DOUBLE AS bn, COALESCE(SUM(notional) FILTER (WHERE s = 'SELL'), 0)::DOUBLE AS sn,
        SUM(COALESCE(commission, 0))::DOUBLE AS commission
      FROM v GROUP BY 1, 2),
c AS (SELECT a.*, lc.latest_close, CASE WHEN bought <> 0 THEN bn / bought END AS avg_buy_price FROM a LEFT JOIN lc USING (ticker))
SELECT account_id, ticker, bought, sold, avg_buy_price, sn - avg_buy_price * sold AS realized, bought - sold AS position,
       latest_close, (latest_close - avg_buy_price) * (bought - sold) AS unrealized, commission,
       (sn - avg_buy_price * sold) + (latest_close - avg_buy_price) * (bought - sold) - commission AS net_pnl,
       100 * ((sn - avg_buy_price * sold) + (latest_close - avg_buy_price) * (bought - sold) - commission) / NULLIF(bn, 0) AS return_pct
FROM c
