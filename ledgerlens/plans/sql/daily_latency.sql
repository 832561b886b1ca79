-- Mean latencies per end date and pool over the 7 days before 2025-05-01.
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1)
SELECT CAST(end_time AS DATE) AS end_date, warehouse_name, COUNT(*) AS queries, AVG(total_elapsed_time) AS avg_elapsed_ms,
       AVG(execution_time) AS avg_execution_ms, AVG(queued_overload_time) AS avg_queued_overload_ms,
       AVG(queued_provisioning_time) AS avg_queued_provisioning_ms
FROM q WHERE end_time >= TIMESTAMP '2025-04-24' AND end_time < TIMESTAMP '2025-05-01' AND warehouse_name IS NOT NULL
GROUP BY 1, 2
