-- Statements of the 7 days before 2025-05-01 that automatic pruning helped.
SELECT insight_id, start_time, query_id, warehouse_name, insight_type_id, insight_topic, is_opportunity, message, suggestions,
       total_elapsed_time / 1000.0 AS elapsed_s
FROM insights WHERE insight_type_id IN ('AUTO_PRUNING', 'SEARCH_INDEX_AND_AUTO_PRUNING') AND start_time >= TIMESTAMP '2025-04-24' AND start_time < TIMESTAMP '2025-05-01' QUALIFY row_number() OVER (PARTITION BY insight_id) = 1
