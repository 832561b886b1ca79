-- Credits per day and pool from the fetch start (2025-02-25) to 2025-04-30.
WITH m AS (SELECT DISTINCT ON (entity_id, start_time) * FROM metering_history)
SELECT CAST(start_time AS DATE) AS usage_date, name AS warehouse_name, SUM(credits_used) AS credits
FROM m
WHERE service_type = 'WAREHOUSE_METERING'
  AND start_time >= TIMESTAMP '2025-02-25' AND start_time < TIMESTAMP '2025-05-01'
GROUP BY ALL
