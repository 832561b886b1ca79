-- Whole seconds per successful refresh over the 30 days before 2025-05-01.
WITH r AS (
  SELECT name, date_diff('second', date_trunc('second', refresh_start_time), date_trunc('second', refresh_end_time)) AS s
  FROM refresh_history WHERE state = 'SUCCEEDED' AND refresh_end_time IS NOT NULL
    AND refresh_start_time >= TIMESTAMP '2025-04-01' AND refresh_start_time < TIMESTAMP '2025-05-01')
SELECT name, COUNT(*) AS refreshes, AVG(s) AS avg_seconds, MAX(s)::BIGINT AS max_seconds FROM r GROUP BY 1
