-- Successful SELECTs over 10 s in the last day; top 50.
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1)
SELECT query_id, left(query_text, 150) AS query_preview, user_name, warehouse_name, warehouse_size,
       total_elapsed_time / 1000.0 AS elapsed_s, execution_time / 1000.0 AS execution_s,
       (queued_overload_time + queued_provisioning_time) / 1000.0 AS queued_s, bytes_scanned / 1073741824.0 AS gb_scanned, start_time
FROM q WHERE execution_status = 'SUCCESS' AND query_type = 'SELECT' AND total_elapsed_time > 10000
  AND start_time >= TIMESTAMP '2025-04-30' AND start_time < TIMESTAMP '2025-05-01'
ORDER BY total_elapsed_time DESC, query_id LIMIT 50
