-- Rolling 20-bar lowest and highest close.
WITH b AS (SELECT upper(trim(ticker)) AS ticker, price_date, open, high, low, close, volume FROM daily_prices WHERE close IS NOT NULL QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)), price_date ORDER BY ingested_at DESC) = 1)
SELECT ticker, price_date, CASE WHEN COUNT(*) OVER w = 20 THEN MIN(close) OVER w END AS support,
       CASE WHEN COUNT(*) OVER w = 20 THEN MAX(close) OVER w END AS resistance
FROM b WINDOW w AS (PARTITION BY ticker ORDER BY price_date ROWS 19 PRECEDING)
