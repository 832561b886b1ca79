-- Partitions skipped in statements that automatic pruning helped in the 7 days before 2025-05-01; top 50.
WITH i AS (SELECT * FROM insights WHERE insight_type_id IN ('AUTO_PRUNING', 'SEARCH_INDEX_AND_AUTO_PRUNING') AND start_time >= TIMESTAMP '2025-04-24' AND start_time < TIMESTAMP '2025-05-01' QUALIFY row_number() OVER (PARTITION BY insight_id) = 1),
q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1)
SELECT insight_id, i.start_time, query_id, i.warehouse_name, insight_type_id, partitions_scanned, partitions_total,
       CASE WHEN partitions_total > 0 THEN (2000 * (partitions_total - partitions_scanned) + partitions_total) // (2 * partitions_total) / 10.0 END AS pct_pruned,
       bytes_scanned, execution_time / 1000.0 AS execution_s, left(query_text, 200) AS query_preview
FROM i JOIN q USING (query_id) ORDER BY pct_pruned DESC NULLS LAST, insight_id LIMIT 50
