-- What the engine noted in the 7 days before 2025-05-01, per topic and type.
WITH i AS (SELECT * FROM insights WHERE start_time >= TIMESTAMP '2025-04-24' AND start_time < TIMESTAMP '2025-05-01' QUALIFY row_number() OVER (PARTITION BY insight_id) = 1)
SELECT insight_topic, insight_type_id, COUNT(*) AS insights, COUNT(DISTINCT query_parameterized_hash) AS distinct_hashes,
       COUNT(*) FILTER (WHERE is_opportunity) AS opportunities
FROM i GROUP BY 1, 2
