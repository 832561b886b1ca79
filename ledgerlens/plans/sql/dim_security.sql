-- Distinct upper-cased tickers numbered in order, with default names and sectors.
WITH t AS (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM daily_prices WHERE ticker IS NOT NULL)
SELECT row_number() OVER (ORDER BY ticker) AS security_key, ticker, ticker AS security_name, 'Unknown' AS sector FROM t
