-- Resize, suspend and resume events per pool in April 2025; STARTED rows skipped.
SELECT warehouse_name,
       COUNT(*) FILTER (WHERE upper(event_name) LIKE '%RESIZE%') AS resizes,
       COUNT(*) FILTER (WHERE upper(event_name) LIKE '%SUSPEND%') AS suspends,
       COUNT(*) FILTER (WHERE upper(event_name) LIKE '%RESUME%') AS resumes
FROM warehouse_events
WHERE "timestamp" >= TIMESTAMP '2025-04-01' AND "timestamp" < TIMESTAMP '2025-05-01'
  AND (event_state IS NULL OR upper(event_state) <> 'STARTED')
GROUP BY 1
