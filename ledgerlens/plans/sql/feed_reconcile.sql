-- Bars missing from one feed or with a different close.
WITH r AS (SELECT upper(trim(ticker)) AS ticker, price_date, source, close FROM daily_prices
           QUALIFY row_number() OVER (PARTITION BY source, upper(trim(ticker)), price_date ORDER BY ingested_at DESC) = 1),
o AS (SELECT * FROM r WHERE source = 'feed_a'), th AS (SELECT * FROM r WHERE source = 'feed_b'),
j AS (SELECT COALESCE(o.ticker, th.ticker) AS ticker, COALESCE(o.price_date, th.price_date) AS price_date,
             o.source IS NOT NULL AS has_o, th.source IS NOT NULL AS has_t, o.close AS ours_close, th.close AS theirs_close
      FROM o FULL JOIN th ON o.ticker = th.ticker AND o.price_date = th.price_date)
SELECT ticker, price_date,
       CASE WHEN NOT has_t THEN 'missing_theirs' WHEN NOT has_o THEN 'missing_ours' ELSE 'value' END AS break_type,
       ours_close, theirs_close
FROM j WHERE NOT has_t OR NOT has_o OR ours_close IS DISTINCT FROM theirs_close
