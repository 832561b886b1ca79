-- Tables holding bytes retained for clones; top 20.
SELECT table_id, table_catalog, table_schema, table_name, retained_for_clone_bytes / 1073741824.0 AS retained_gb,
       CASE WHEN active_bytes <> 0 THEN ROUND(retained_for_clone_bytes::DECIMAL(38,6) * 100 / active_bytes, 2)::DOUBLE END AS pct_of_active
FROM table_storage WHERE retained_for_clone_bytes > 0 ORDER BY retained_for_clone_bytes DESC, table_id LIMIT 20
