-- Drawdown from the running peak per ticker and date.
WITH b AS (SELECT upper(trim(ticker)) AS ticker, price_date, open, high, low, close, volume FROM daily_prices WHERE close IS NOT NULL QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)), price_date ORDER BY ingested_at DESC) = 1),
p AS (SELECT ticker, price_date, close, MAX(close) OVER (PARTITION BY ticker ORDER BY price_date ROWS UNBOUNDED PRECEDING) AS peak FROM b)
SELECT *, 1 - close / peak AS drawdown,
       MAX(1 - close / peak) OVER (PARTITION BY ticker ORDER BY price_date ROWS UNBOUNDED PRECEDING) AS max_drawdown
FROM p
