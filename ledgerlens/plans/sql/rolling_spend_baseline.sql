-- Zero-filled daily credits per service over the whole input, with the previous 28 days' median and stddev.
WITH m AS (SELECT DISTINCT ON (entity_id, start_time) * FROM metering_history),
d AS (SELECT service_type, CAST(start_time AS DATE) AS usage_date, SUM(credits_used) AS credits FROM m GROUP BY ALL),
b AS (SELECT MIN(usage_date) AS lo, MAX(usage_date) AS hi FROM d),
grid AS (
  SELECT s.service_type, CAST(g.usage_date AS DATE) AS usage_date
  FROM (SELECT DISTINCT service_type FROM d) s, b,
       LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS usage_date) g),
f AS (
  SELECT grid.service_type, grid.usage_date, COALESCE(d.credits, 0)::DOUBLE AS credits
  FROM grid LEFT JOIN d USING (service_type, usage_date))
SELECT service_type, usage_date, credits,
  CASE WHEN COUNT(credits) OVER w >= 14 THEN quantile_cont(credits, 0.5) OVER w END AS baseline_median,
  CASE WHEN COUNT(credits) OVER w >= 14 THEN stddev_samp(credits) OVER w END AS baseline_sd
FROM f
WINDOW w AS (PARTITION BY service_type ORDER BY usage_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
