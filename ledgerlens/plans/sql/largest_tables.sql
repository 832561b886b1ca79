-- The 20 largest live tables.
SELECT table_id, table_catalog, table_schema, table_name, row_count, bytes / 1073741824.0 AS size_gb
FROM table_storage WHERE deleted IS NULL ORDER BY bytes DESC NULLS LAST, table_id LIMIT 20
