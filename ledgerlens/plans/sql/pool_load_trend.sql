-- Daily load of BI_DASHBOARD_WH in April 2025.
SELECT date_trunc('day', start_time) AS bucket, AVG(avg_running) AS avg_running, MAX(avg_running) AS peak_running,
       AVG(avg_queued_load) AS avg_queued, AVG(avg_blocked) AS avg_blocked
FROM warehouse_load
WHERE warehouse_name = 'BI_DASHBOARD_WH' AND start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01'
GROUP BY 1
