-- Profile and first matching cause of statements started on 2025-04-30.
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1)
SELECT query_id, total_elapsed_time / 1000.0 AS elapsed_s, compilation_time / 1000.0 AS compile_s, execution_time / 1000.0 AS execution_s,
       (queued_overload_time + queued_provisioning_time) / 1000.0 AS queued_s, bytes_scanned / 1073741824.0 AS gb_scanned,
       (bytes_spilled_to_local_storage + bytes_spilled_to_remote_storage) / 1073741824.0 AS gb_spilled,
       CASE WHEN partitions_total <> 0 THEN 100 * partitions_scanned / partitions_total END AS pct_scanned,
       CASE WHEN partitions_total > 1 AND partitions_scanned = partitions_total THEN 'full_scan'
            WHEN queued_overload_time + queued_provisioning_time > 0.5 * total_elapsed_time THEN 'queued'
            WHEN bytes_spilled_to_local_storage > 0 OR bytes_spilled_to_remote_storage > 0 THEN 'spill' END AS cause
FROM q WHERE CAST(start_time AS DATE) = DATE '2025-04-30'
