-- First hour each pool's month-to-date credits reach 75, 90, 100 and 110 percent of a 50-credit quota.
WITH m AS (SELECT DISTINCT ON (entity_id, start_time) * FROM metering_history WHERE service_type = 'WAREHOUSE_METERING'),
r AS (
  SELECT name AS warehouse_name, CAST(date_trunc('month', start_time) AS DATE) AS month, start_time,
         SUM(credits_used) OVER (PARTITION BY name, date_trunc('month', start_time) ORDER BY start_time) AS mtd
  FROM m),
t(pct, action) AS (VALUES (75, 'NOTIFY'), (90, 'NOTIFY'), (100, 'SUSPEND'), (110, 'SUSPEND_IMMEDIATE'))
SELECT warehouse_name, month, pct::INTEGER AS threshold_pct, action, MIN(start_time) AS reached_at,
       arg_min(mtd, start_time) AS mtd_credits
FROM r JOIN t ON r.mtd >= t.pct * 50 / 100.0
GROUP BY ALL
