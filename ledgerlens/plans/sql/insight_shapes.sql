-- Query shapes that automatic pruning helped more than once in the 30 days before 2025-05-01; top 50.
WITH i AS (SELECT * FROM insights WHERE insight_type_id IN ('AUTO_PRUNING', 'SEARCH_INDEX_AND_AUTO_PRUNING') AND start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01' QUALIFY row_number() OVER (PARTITION BY insight_id) = 1)
SELECT query_parameterized_hash, min(warehouse_name) AS warehouse_name, COUNT(*) AS runs, min(start_time) AS first_seen, max(start_time) AS last_seen,
       (2 * sum(total_elapsed_time) + 10 * count(total_elapsed_time)) // (20 * count(total_elapsed_time)) / 100.0 AS avg_elapsed_s
FROM i GROUP BY 1 HAVING COUNT(*) > 1 ORDER BY runs DESC, query_parameterized_hash NULLS LAST LIMIT 50
