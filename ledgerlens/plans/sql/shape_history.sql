-- Each run in the 30 days before 2025-05-01 of the query shape that automatic pruning helped most often.
WITH i AS (SELECT * FROM insights WHERE insight_type_id IN ('AUTO_PRUNING', 'SEARCH_INDEX_AND_AUTO_PRUNING') AND start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01' QUALIFY row_number() OVER (PARTITION BY insight_id) = 1),
q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1),
h AS (SELECT query_parameterized_hash FROM i WHERE query_parameterized_hash IS NOT NULL
      GROUP BY 1 HAVING COUNT(*) > 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1)
SELECT query_id, start_time, execution_time / 1000.0 AS execution_s, partitions_scanned, partitions_total,
       CASE WHEN partitions_total > 0 THEN (2000 * (partitions_total - partitions_scanned) + partitions_total) // (2 * partitions_total) / 10.0 END AS pct_pruned
FROM q JOIN h USING (query_parameterized_hash) WHERE start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01'
