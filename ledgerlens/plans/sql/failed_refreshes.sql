-- Failed refreshes in the 7 days before 2025-05-01 and whether one failed in the last 10 minutes.
SELECT name, refresh_start_time, refresh_end_time, state_code, state_message,
  (SELECT COUNT(*) > 0 FROM refresh_history WHERE state = 'FAILED'
     AND refresh_start_time >= TIMESTAMP '2025-04-30 23:50:00' AND refresh_start_time < TIMESTAMP '2025-05-01') AS alert_due
FROM refresh_history WHERE state = 'FAILED'
  AND refresh_start_time >= TIMESTAMP '2025-04-24' AND refresh_start_time < TIMESTAMP '2025-05-01'
