-- Query count and distinct users per pool and start date (the job estimates the distinct count).
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1)
SELECT warehouse_name, CAST(start_time AS DATE) AS start_date, COUNT(*) AS queries, COUNT(DISTINCT user_name) AS distinct_users
FROM q WHERE warehouse_name IS NOT NULL GROUP BY 1, 2
