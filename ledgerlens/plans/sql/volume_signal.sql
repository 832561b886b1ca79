-- Volume against its 20-bar mean.
WITH b AS (SELECT upper(trim(ticker)) AS ticker, price_date, open, high, low, close, volume FROM daily_prices WHERE close IS NOT NULL QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)), price_date ORDER BY ingested_at DESC) = 1),
v AS (SELECT ticker, price_date, volume,
        CASE WHEN COUNT(*) OVER w = 20 AND COUNT(volume) OVER w = 20 THEN AVG(volume) OVER w END AS avg_volume20
      FROM b WINDOW w AS (PARTITION BY ticker ORDER BY price_date ROWS 19 PRECEDING))
SELECT *, CASE WHEN avg_volume20 IS NULL OR volume IS NULL THEN NULL WHEN volume > 1.2 * avg_volume20 THEN 'HIGH'
               WHEN volume < 0.8 * avg_volume20 THEN 'LOW' ELSE 'NORMAL' END AS signal
FROM v
