-- Per user successful SELECTs in 7 days; top 20 by mean elapsed time.
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1)
SELECT user_name, COUNT(*) AS query_count, AVG(total_elapsed_time) / 1000.0 AS avg_elapsed_s,
       MAX(total_elapsed_time) / 1000.0 AS max_elapsed_s, SUM(bytes_scanned) / 1073741824.0 AS gb_scanned,
       AVG(partitions_scanned) AS avg_partitions_scanned, COUNT(*) FILTER (WHERE bytes_spilled_to_local_storage > 0) AS local_spill_queries
FROM q WHERE execution_status = 'SUCCESS' AND query_type = 'SELECT' AND start_time >= TIMESTAMP '2025-04-24' AND start_time < TIMESTAMP '2025-05-01'
GROUP BY 1 ORDER BY avg_elapsed_s DESC, user_name LIMIT 20
