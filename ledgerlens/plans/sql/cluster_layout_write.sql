-- Every query-log row with the listed columns (the job stores them clustered by start time).
SELECT query_id, start_time, user_name, warehouse_name, execution_time, loaded_at FROM query_history
