-- Pool health over April 2025: metered hours joined to hourly mean load.
WITH m AS (
  SELECT DISTINCT ON (entity_id, start_time) * FROM metering_history
  WHERE service_type = 'WAREHOUSE_METERING' AND start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01'),
l AS (
  SELECT warehouse_name, date_trunc('hour', start_time) AS hour, AVG(avg_running) AS running, AVG(avg_queued_load) AS queued
  FROM warehouse_load WHERE start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01' GROUP BY ALL),
j AS (
  SELECT m.name AS warehouse_name, m.credits_used, COALESCE(l.running, 0) AS running, COALESCE(l.queued, 0) AS queued
  FROM m LEFT JOIN l ON l.warehouse_name = m.name AND l.hour = m.start_time),
p AS (
  SELECT warehouse_name, SUM(credits_used) AS total, COALESCE(SUM(credits_used) FILTER (WHERE running < 0.05), 0) AS idle,
         AVG(queued) AS avg_queued, AVG(running) AS avg_running, MAX(running) AS peak_running
  FROM j GROUP BY 1)
SELECT warehouse_name, total::DOUBLE AS total_credits, idle::DOUBLE AS idle_credits, avg_queued, avg_running, peak_running,
       CASE WHEN total <> 0 THEN (idle / total)::DOUBLE END AS idle_share,
       CASE WHEN avg_running = 0 THEN 0.0 ELSE avg_queued / avg_running END AS queue_ratio
FROM p
