-- Statements that automatic pruning helped, per day of the 30 days before 2025-05-01.
WITH i AS (SELECT * FROM insights WHERE insight_type_id IN ('AUTO_PRUNING', 'SEARCH_INDEX_AND_AUTO_PRUNING') AND start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01' QUALIFY row_number() OVER (PARTITION BY insight_id) = 1)
SELECT CAST(start_time AS DATE) AS day, COUNT(*) AS hits, COUNT(DISTINCT query_parameterized_hash) AS distinct_shapes,
       (2 * sum(total_elapsed_time) + 10 * count(total_elapsed_time)) // (20 * count(total_elapsed_time)) / 100.0 AS avg_elapsed_s
FROM i GROUP BY 1
