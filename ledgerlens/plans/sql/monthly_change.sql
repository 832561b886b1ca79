-- Percent change over 21 bars, or from the first bar when shorter.
WITH b AS (SELECT upper(trim(ticker)) AS ticker, price_date, open, high, low, close, volume FROM daily_prices WHERE close IS NOT NULL QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)), price_date ORDER BY ingested_at DESC) = 1),
c AS (SELECT ticker, price_date, close,
        COALESCE(lag(close, 21) OVER w, first_value(close) OVER w) AS base_close
      FROM b WINDOW w AS (PARTITION BY ticker ORDER BY price_date))
SELECT ticker, price_date, base_close, CASE WHEN base_close <> 0 THEN 100 * (close / base_close - 1) END AS change_pct FROM c
