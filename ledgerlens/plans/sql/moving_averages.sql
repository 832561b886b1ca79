-- 20- and 50-bar moving averages with price position.
WITH b AS (SELECT upper(trim(ticker)) AS ticker, price_date, open, high, low, close, volume FROM daily_prices WHERE close IS NOT NULL QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)), price_date ORDER BY ingested_at DESC) = 1),
s AS (SELECT ticker, price_date, close,
        CASE WHEN COUNT(*) OVER w20 = 20 THEN AVG(close) OVER w20 END AS sma20,
        CASE WHEN COUNT(*) OVER w50 = 50 THEN AVG(close) OVER w50 END AS sma50
      FROM b WINDOW w20 AS (PARTITION BY ticker ORDER BY price_date ROWS 19 PRECEDING),
                    w50 AS (PARTITION BY ticker ORDER BY price_date ROWS 49 PRECEDING))
SELECT *, CASE WHEN close > sma20 THEN 'ABOVE' ELSE 'BELOW' END AS vs_sma20,
          CASE WHEN close > sma50 THEN 'ABOVE' ELSE 'BELOW' END AS vs_sma50
FROM s
