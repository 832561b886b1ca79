-- Pipe credits, MB and files per day over 30 days; top 30.
WITH m AS (SELECT DISTINCT ON (entity_id, start_time) * FROM metering_history)
SELECT CAST(start_time AS DATE) AS usage_date, name AS pipe_name, SUM(credits_used) AS credits,
       SUM(bytes_inserted) / 1048576.0 AS mb_inserted, SUM(files_inserted)::BIGINT AS files_inserted
FROM m WHERE service_type = 'PIPE' AND start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01'
GROUP BY 1, 2 ORDER BY credits DESC, usage_date, pipe_name LIMIT 30
