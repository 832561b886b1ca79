-- Per pool credit sums and activity over the 30 days before 2025-05-01.
WITH m AS (SELECT DISTINCT ON (entity_id, start_time) * FROM metering_history)
SELECT name AS warehouse_name, SUM(credits_used) AS total_credits, SUM(credits_used_compute) AS compute_credits,
       SUM(credits_used_cloud_services) AS cloud_credits, AVG(credits_used)::DOUBLE AS avg_credits_per_hour,
       COUNT(DISTINCT start_time) AS active_hours, COUNT(DISTINCT CAST(start_time AS DATE)) AS active_days,
       MIN(start_time) AS first_activity, MAX(start_time) AS last_activity
FROM m WHERE service_type = 'WAREHOUSE_METERING' AND start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01'
GROUP BY 1
