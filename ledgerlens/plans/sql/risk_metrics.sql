-- Volatility, VaR, beta, alpha and Sharpe of daily returns per ticker.
WITH b AS (SELECT upper(trim(ticker)) AS ticker, price_date, open, high, low, close, volume FROM daily_prices WHERE close IS NOT NULL QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)), price_date ORDER BY ingested_at DESC) = 1),
r AS (SELECT ticker, price_date, close / lag(close) OVER (PARTITION BY ticker ORDER BY price_date) - 1 AS r FROM b),
r2 AS (SELECT * FROM r WHERE r IS NOT NULL),
m AS (SELECT price_date, AVG(r) AS m FROM r2 GROUP BY 1),
a AS (SELECT ticker, COUNT(r) AS returns, stddev_samp(r) AS volatility, -quantile_cont(r, 0.05) AS var95,
             covar_samp(r, m) AS cov, var_samp(m) AS varm, AVG(r) AS mr, AVG(m) AS mm
      FROM r2 JOIN m USING (price_date) GROUP BY 1 HAVING COUNT(r) >= 2)
SELECT ticker, returns, volatility, var95, cov / NULLIF(varm, 0) AS beta, mr - cov / NULLIF(varm, 0) * mm AS alpha,
       mr / NULLIF(volatility, 0) AS sharpe
FROM a
