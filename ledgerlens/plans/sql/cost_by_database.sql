-- Estimated credits per database in April 2025 with early and late halves (split at 2025-04-16).
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1),
r AS (
  SELECT COALESCE(database_name, '(no database context)') AS database_name, execution_time,
    start_time < TIMESTAMP '2025-04-16' AS early,
    execution_time / 3600000.0 * CASE warehouse_size WHEN 'X-Small' THEN 1 WHEN 'Small' THEN 2 WHEN 'Medium' THEN 4
      WHEN 'Large' THEN 8 WHEN 'X-Large' THEN 16 WHEN '2X-Large' THEN 32 WHEN '3X-Large' THEN 64 WHEN '4X-Large' THEN 128 ELSE 1 END AS cr
  FROM q WHERE start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01'
    AND warehouse_size IS NOT NULL AND execution_time > 0),
a AS (
  SELECT database_name, COUNT(*) AS runs, SUM(execution_time) / 1000.0 AS total_exec_s, SUM(cr) AS est_credits,
    COALESCE(SUM(cr) FILTER (WHERE early), 0) AS est_credits_early, COALESCE(SUM(cr) FILTER (WHERE NOT early), 0) AS est_credits_late
  FROM r GROUP BY 1)
SELECT *, CASE WHEN est_credits_early <> 0 THEN 100 * (est_credits_late - est_credits_early) / est_credits_early END AS growth_pct
FROM a ORDER BY est_credits DESC, database_name LIMIT 100
