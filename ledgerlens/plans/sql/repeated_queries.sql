-- Identical successful SELECT texts over 2 s run more than three times in the last day; top 20.
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1)
SELECT regexp_replace(query_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS query_text, COUNT(*) AS runs,
       SUM(total_elapsed_time) / 1000.0 AS total_elapsed_s, AVG(total_elapsed_time) / 1000.0 AS avg_elapsed_s
FROM q WHERE execution_status = 'SUCCESS' AND query_type = 'SELECT' AND total_elapsed_time > 2000
  AND start_time >= TIMESTAMP '2025-04-30' AND start_time < TIMESTAMP '2025-05-01'
GROUP BY 1 HAVING COUNT(*) > 3 ORDER BY total_elapsed_s DESC, query_text LIMIT 20
