-- Failed statements in the six hours before 2025-05-01, newest first; top 100.
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1)
SELECT query_id, start_time, user_name, warehouse_name, execution_status, left(query_text, 150) AS query_preview,
       total_elapsed_time / 1000.0 AS elapsed_s
FROM q WHERE start_time >= TIMESTAMP '2025-04-30 18:00:00' AND start_time < TIMESTAMP '2025-05-01' AND execution_status = 'FAIL'
ORDER BY start_time DESC, query_id LIMIT 100
