-- Weekly open, high, low, close and volume per ticker.
WITH b AS (SELECT upper(trim(ticker)) AS ticker, price_date, open, high, low, close, volume FROM daily_prices WHERE close IS NOT NULL QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)), price_date ORDER BY ingested_at DESC) = 1)
SELECT ticker, CAST(date_trunc('week', price_date) AS DATE) AS week_start, arg_min(open, price_date) AS open, MAX(high) AS high,
       MIN(low) AS low, arg_max(close, price_date) AS close, SUM(volume)::BIGINT AS volume, COUNT(*) AS bars
FROM b GROUP BY 1, 2
