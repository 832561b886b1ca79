-- Daily bars with previous close and returns.
WITH b AS (SELECT upper(trim(ticker)) AS ticker, price_date, open, high, low, close, volume FROM daily_prices WHERE close IS NOT NULL QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)), price_date ORDER BY ingested_at DESC) = 1)
SELECT ticker, price_date, close, volume, lag(close) OVER w AS prev_close,
       close / NULLIF(lag(close) OVER w, 0) - 1 AS daily_return,
       close / NULLIF(first_value(close) OVER w, 0) - 1 AS cum_return
FROM b WINDOW w AS (PARTITION BY ticker ORDER BY price_date)
