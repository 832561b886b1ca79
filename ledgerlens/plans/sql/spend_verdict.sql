-- One-row verdict for April 2025 against the 30 days before.
WITH m AS (
  SELECT DISTINCT ON (entity_id, start_time) * FROM metering_history
  WHERE start_time >= TIMESTAMP '2025-03-02' AND start_time < TIMESTAMP '2025-05-01'),
per AS (
  SELECT 'service' AS scope, service_type AS key,
         COALESCE(SUM(credits_used) FILTER (WHERE start_time >= TIMESTAMP '2025-04-01'), 0)
       - COALESCE(SUM(credits_used) FILTER (WHERE start_time < TIMESTAMP '2025-04-01'), 0) AS delta
  FROM m GROUP BY 2
  UNION ALL
  SELECT 'pool', name,
         COALESCE(SUM(credits_used) FILTER (WHERE start_time >= TIMESTAMP '2025-04-01'), 0)
       - COALESCE(SUM(credits_used) FILTER (WHERE start_time < TIMESTAMP '2025-04-01'), 0)
  FROM m WHERE service_type = 'WAREHOUSE_METERING' GROUP BY 2),
tot AS (
  SELECT COALESCE(SUM(credits_used) FILTER (WHERE start_time >= TIMESTAMP '2025-04-01'), 0) AS tc,
         COALESCE(SUM(credits_used) FILTER (WHERE start_time < TIMESTAMP '2025-04-01'), 0) AS tp
  FROM m),
ts AS (SELECT key, delta FROM per WHERE scope = 'service' AND delta > 0 ORDER BY delta DESC, key LIMIT 1),
tpl AS (SELECT key, delta FROM per WHERE scope = 'pool' AND delta > 0 ORDER BY delta DESC, key LIMIT 1)
SELECT ROUND(tc, 2)::DOUBLE AS total_current, ROUND(tp, 2)::DOUBLE AS total_prior,
       ROUND(tc - tp, 2)::DOUBLE AS delta,
       CASE WHEN tp > 0 THEN ROUND((tc - tp) * 100 / tp, 2)::DOUBLE END AS pct_change,
       CASE WHEN tp = 0 THEN NULL WHEN tc - tp > 0 THEN 'UP' WHEN tc - tp < 0 THEN 'DOWN' ELSE 'FLAT' END AS direction,
       (SELECT key FROM ts) AS top_service, (SELECT ROUND(delta, 2)::DOUBLE FROM ts) AS top_service_delta,
       (SELECT key FROM tpl) AS top_pool, (SELECT ROUND(delta, 2)::DOUBLE FROM tpl) AS top_pool_delta
FROM tot
