-- Per pool: queued statements in the last day.
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1)
SELECT warehouse_name, COUNT(*) AS queued_queries, AVG(queued_overload_time) / 1000.0 AS avg_queued_s,
       MAX(queued_overload_time) / 1000.0 AS max_queued_s,
       AVG(CASE WHEN total_elapsed_time <> 0 THEN queued_overload_time / total_elapsed_time END) AS avg_queued_share
FROM q WHERE queued_overload_time > 0 AND start_time >= TIMESTAMP '2025-04-30' AND start_time < TIMESTAMP '2025-05-01'
GROUP BY 1
