-- Range, point, IN-list, combined and recent-window lookup counts over the de-duplicated log.
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1)
SELECT COUNT(*) FILTER (WHERE start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01') AS range_count,
       COUNT(*) FILTER (WHERE user_name = 'SVC_DASHBOARD') AS point_count,
       COUNT(*) FILTER (WHERE warehouse_name = 'BI_DASHBOARD_WH' OR warehouse_name LIKE '%\_WH\_00001' ESCAPE '\') AS in_list_count,
       COUNT(*) FILTER (WHERE start_time >= TIMESTAMP '2025-04-01' AND start_time < TIMESTAMP '2025-05-01' AND user_name = 'SVC_DASHBOARD'
                        AND (warehouse_name = 'BI_DASHBOARD_WH' OR warehouse_name LIKE '%\_WH\_00001' ESCAPE '\')) AS combined_count,
       COUNT(*) FILTER (WHERE start_time >= TIMESTAMP '2025-04-24' AND start_time < TIMESTAMP '2025-05-01') AS recent_count
FROM q
