-- Daily pool credits over the 30 days before 2025-05-01.
WITH m AS (SELECT DISTINCT ON (entity_id, start_time) * FROM metering_history)
SELECT CAST(start_time AS DATE) AS usage_date, SUM(credits_used) AS total_credits, SUM(credits_used_compute) AS compute_credits,
       SUM(credits_used_cloud_services) AS cloud_credits,
       CASE WHEN SUM(credits_used_compute) <> 0 THEN ROUND(SUM(credits_used_cloud_services) * 100 / SUM(credits_used_compute), 2)::DOUBLE END AS cloud_pct
FROM m WHERE service_type = 'WAREHOUSE_METERING' AND start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01'
GROUP BY 1
