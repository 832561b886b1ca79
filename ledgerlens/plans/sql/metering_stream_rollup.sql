-- Daily credits and distinct metered hours per service, copies counted once.
WITH m AS (SELECT DISTINCT ON (entity_id, start_time) * FROM metering_history)
SELECT CAST(start_time AS DATE) AS usage_date, service_type, SUM(credits_used) AS credits, COUNT(*) AS hours FROM m GROUP BY 1, 2
