-- The newest 500 April 2025 events of BI_DASHBOARD_WH.
SELECT "timestamp" AS event_time, event_name, event_reason, event_state, cluster_number
FROM warehouse_events
WHERE warehouse_name = 'BI_DASHBOARD_WH' AND "timestamp" >= TIMESTAMP '2025-04-01' AND "timestamp" < TIMESTAMP '2025-05-01'
ORDER BY "timestamp" DESC, event_name, event_state NULLS LAST, cluster_number NULLS LAST
LIMIT 500
