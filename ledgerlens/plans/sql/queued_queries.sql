-- Statements queued over 5 s in the last day; top 20.
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1)
SELECT query_id, warehouse_name, queued_overload_time / 1000.0 AS queued_s, total_elapsed_time / 1000.0 AS elapsed_s,
       CASE WHEN total_elapsed_time <> 0 THEN ROUND(queued_overload_time::DECIMAL(38,6) * 100 / total_elapsed_time, 2)::DOUBLE END AS pct_queued
FROM q WHERE queued_overload_time > 5000 AND start_time >= TIMESTAMP '2025-04-30' AND start_time < TIMESTAMP '2025-05-01'
ORDER BY queued_overload_time DESC, query_id LIMIT 20
