-- Credits per service and Monday-based week inside April 2025.
WITH m AS (SELECT DISTINCT ON (entity_id, start_time) * FROM metering_history)
SELECT CAST(date_trunc('week', start_time) AS DATE) AS bucket_start, service_type, SUM(credits_used) AS credits
FROM m
WHERE start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01'
GROUP BY ALL
