-- The 200 costliest parameterized hashes in April 2025 (mid-window 2025-04-16).
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1),
r AS (
  SELECT *, query_parameterized_hash AS qhash, start_time < TIMESTAMP '2025-04-16' AS early,
    execution_time / 3600000.0 * CASE warehouse_size WHEN 'X-Small' THEN 1 WHEN 'Small' THEN 2 WHEN 'Medium' THEN 4
      WHEN 'Large' THEN 8 WHEN 'X-Large' THEN 16 WHEN '2X-Large' THEN 32 WHEN '3X-Large' THEN 64 WHEN '4X-Large' THEN 128 ELSE 1 END AS cr
  FROM q
  WHERE start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01'
    AND query_parameterized_hash IS NOT NULL AND warehouse_size IS NOT NULL AND execution_time > 0),
wh AS (SELECT qhash, warehouse_name FROM r WHERE warehouse_name IS NOT NULL GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY qhash ORDER BY COUNT(*) DESC, warehouse_name) = 1),
sz AS (SELECT qhash, warehouse_size FROM r GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY qhash ORDER BY COUNT(*) DESC, warehouse_size) = 1),
a AS (
  SELECT qhash, left(MIN(query_text), 140) AS sample_text, COUNT(*) AS runs,
    COUNT(*) FILTER (WHERE early) AS runs_early, COUNT(*) FILTER (WHERE NOT early) AS runs_late,
    SUM(execution_time) / 1000.0 AS total_exec_s, AVG(execution_time) / 1000.0 AS avg_exec_s,
    AVG(execution_time) FILTER (WHERE early) / 1000.0 AS avg_exec_s_early,
    AVG(execution_time) FILTER (WHERE NOT early) / 1000.0 AS avg_exec_s_late,
    quantile_disc(execution_time, 0.95) / 1000.0 AS p95_exec_s,
    SUM(queued_overload_time) / 1000.0 AS queued_overload_s,
    SUM(bytes_scanned) / 1073741824.0 AS gb_scanned,
    SUM(bytes_spilled_to_local_storage) / 1073741824.0 AS gb_spill_local,
    SUM(bytes_spilled_to_remote_storage) / 1073741824.0 AS gb_spill_remote,
    CASE WHEN SUM(partitions_total) <> 0 THEN SUM(partitions_scanned) / SUM(partitions_total) END AS scan_ratio,
    SUM(partitions_total)::BIGINT AS partitions_total, SUM(cr) AS est_credits
  FROM r GROUP BY 1)
SELECT a.qhash, sample_text, wh.warehouse_name AS warehouse, sz.warehouse_size AS wh_size, runs, runs_early, runs_late,
       total_exec_s, avg_exec_s, avg_exec_s_early, avg_exec_s_late, p95_exec_s, queued_overload_s, gb_scanned,
       gb_spill_local, gb_spill_remote, scan_ratio, partitions_total, est_credits
FROM a LEFT JOIN wh USING (qhash) LEFT JOIN sz USING (qhash)
ORDER BY est_credits DESC, qhash LIMIT 200
