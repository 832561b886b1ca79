-- Date dimension of the dates observed in prices and trades.
WITH d AS (SELECT price_date AS full_date FROM daily_prices UNION SELECT trade_date FROM trades)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date, year(full_date)::INTEGER AS year,
       quarter(full_date)::INTEGER AS quarter, month(full_date)::INTEGER AS month, strftime(full_date, '%b') AS month_name,
       day(full_date)::INTEGER AS day_of_month, dayofweek(full_date)::INTEGER AS day_of_week,
       dayofweek(full_date) BETWEEN 1 AND 5 AS is_weekday
FROM d WHERE full_date IS NOT NULL
