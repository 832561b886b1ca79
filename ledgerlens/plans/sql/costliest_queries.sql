-- Successful statements in 7 days by estimated credits; top 30.
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1)
SELECT query_id, left(query_text, 150) AS query_preview, user_name, warehouse_name, warehouse_size,
       execution_time / 1000.0 AS execution_s, execution_time / 3600000.0 * CASE warehouse_size WHEN 'X-Small' THEN 1 WHEN 'Small' THEN 2 WHEN 'Medium' THEN 4 WHEN 'Large' THEN 8 WHEN 'X-Large' THEN 16 WHEN '2X-Large' THEN 32 WHEN '3X-Large' THEN 64 WHEN '4X-Large' THEN 128 ELSE 0 END AS estimated_credits, start_time
FROM q WHERE execution_status = 'SUCCESS' AND start_time >= TIMESTAMP '2025-04-24' AND start_time < TIMESTAMP '2025-05-01'
ORDER BY estimated_credits DESC, query_id LIMIT 30
