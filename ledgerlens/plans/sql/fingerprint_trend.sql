-- Daily runs and latency in April 2025 of the parameterized hash with the most rows.
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1),
r AS (SELECT * FROM q WHERE start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01'),
h AS (SELECT query_parameterized_hash AS qh FROM r WHERE query_parameterized_hash IS NOT NULL GROUP BY 1
      ORDER BY COUNT(*) DESC, 1 LIMIT 1)
SELECT CAST(date_trunc('day', start_time) AS DATE) AS bucket, COUNT(*) AS runs, AVG(execution_time) / 1000.0 AS avg_exec_s,
       quantile_disc(execution_time, 0.95) / 1000.0 AS p95_exec_s, SUM(bytes_scanned) / 1073741824.0 AS gb_scanned,
       (SUM(bytes_spilled_to_local_storage) + SUM(bytes_spilled_to_remote_storage)) / 1073741824.0 AS gb_spilled
FROM r WHERE query_parameterized_hash = (SELECT qh FROM h)
GROUP BY 1
