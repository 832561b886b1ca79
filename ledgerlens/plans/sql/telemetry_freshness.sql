-- Latest end time among statements started in the three days before 2025-05-01, and its lag in minutes.
WITH x AS (
  SELECT MAX(end_time) AS latest_end_time FROM query_history
  WHERE start_time >= TIMESTAMP '2025-04-28' AND start_time < TIMESTAMP '2025-05-01')
SELECT latest_end_time,
       CASE WHEN latest_end_time IS NOT NULL
            THEN CAST(floor(epoch_us(TIMESTAMP '2025-05-01' - latest_end_time) / 60000000) AS BIGINT) END AS lag_minutes
FROM x
