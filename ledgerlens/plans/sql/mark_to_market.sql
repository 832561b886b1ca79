-- Daily value of each account's BUY/SELL positions at the latest close on or before each price date.
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM trades),
tt AS (SELECT account_id, upper(trim(ticker)) AS tk, trade_date, upper(trim(side)) AS s, quantity FROM t),
fst AS (SELECT account_id, MIN(trade_date) AS fd FROM tt GROUP BY 1),
dates AS (SELECT DISTINCT price_date AS d FROM daily_prices WHERE price_date <= DATE '2025-04-30'),
ad AS (SELECT account_id, d FROM fst JOIN dates ON d >= fd),
deltas AS (SELECT account_id, tk, trade_date, SUM(CASE WHEN s = 'BUY' THEN quantity ELSE -quantity END) AS dq
           FROM tt WHERE s IN ('BUY', 'SELL') GROUP BY 1, 2, 3),
pos AS (SELECT ad.account_id, ad.d, dl.tk, SUM(dl.dq) AS q FROM ad JOIN deltas dl ON dl.account_id = ad.account_id AND dl.trade_date <= ad.d
        GROUP BY 1, 2, 3),
bars AS (SELECT upper(trim(ticker)) AS ticker, price_date, close FROM daily_prices WHERE close IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)), price_date ORDER BY ingested_at DESC) = 1),
pc AS (SELECT pos.account_id, pos.d, pos.q * bars.close AS v FROM pos ASOF LEFT JOIN bars ON pos.tk = bars.ticker AND pos.d >= bars.price_date)
SELECT ad.account_id, ad.d AS value_date, COALESCE(SUM(pc.v), 0.0) AS market_value
FROM ad LEFT JOIN pc ON pc.account_id = ad.account_id AND pc.d = ad.d GROUP BY 1, 2
