-- Statements that spilled in 7 days, worst remote spill first; top 30.
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1)
SELECT query_id, warehouse_name, warehouse_size, bytes_spilled_to_local_storage / 1073741824.0 AS gb_spilled_local,
       bytes_spilled_to_remote_storage / 1073741824.0 AS gb_spilled_remote, execution_time / 1000.0 AS execution_s, start_time
FROM q WHERE (bytes_spilled_to_local_storage > 0 OR bytes_spilled_to_remote_storage > 0)
  AND start_time >= TIMESTAMP '2025-04-24' AND start_time < TIMESTAMP '2025-05-01'
ORDER BY bytes_spilled_to_remote_storage DESC, bytes_spilled_to_local_storage DESC, query_id LIMIT 30
