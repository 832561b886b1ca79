-- Statements over 5 s scanning more than 80% of over 100 partitions in 7 days; top 30.
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1)
SELECT query_id, left(query_text, 150) AS query_preview, warehouse_name, partitions_scanned, partitions_total,
       ROUND(partitions_scanned::DECIMAL(38,6) * 100 / partitions_total, 2)::DOUBLE AS pct_scanned,
       execution_time / 1000.0 AS execution_s, start_time
FROM q WHERE start_time >= TIMESTAMP '2025-04-24' AND start_time < TIMESTAMP '2025-05-01'
  AND partitions_total > 100 AND partitions_scanned / partitions_total > 0.8 AND execution_time > 5000
ORDER BY pct_scanned DESC, execution_time DESC, query_id LIMIT 30
