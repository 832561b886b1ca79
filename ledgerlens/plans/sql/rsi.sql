-- 14-bar RSI with simple means and signals.
WITH b AS (SELECT upper(trim(ticker)) AS ticker, price_date, open, high, low, close, volume FROM daily_prices WHERE close IS NOT NULL QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)), price_date ORDER BY ingested_at DESC) = 1),
c AS (SELECT ticker, price_date, close - lag(close) OVER (PARTITION BY ticker ORDER BY price_date) AS chg FROM b),
g AS (SELECT ticker, price_date,
        CASE WHEN COUNT(chg) OVER w = 14 THEN AVG(GREATEST(chg, 0)) OVER w END AS ag,
        CASE WHEN COUNT(chg) OVER w = 14 THEN AVG(GREATEST(-chg, 0)) OVER w END AS al
      FROM c WINDOW w AS (PARTITION BY ticker ORDER BY price_date ROWS 13 PRECEDING)),
r AS (SELECT ticker, price_date, ROUND(100 - 100 / (1 + ag / CASE WHEN al = 0 THEN 1e-9 ELSE al END), 1) AS rsi14 FROM g)
SELECT *, CASE WHEN rsi14 > 70 THEN 'OVERBOUGHT' WHEN rsi14 < 30 THEN 'OVERSOLD' WHEN rsi14 IS NOT NULL THEN 'NEUTRAL' END AS signal FROM r
