-- Live tables over 10M rows without a clustering key; top 20 by bytes.
SELECT table_id, table_catalog, table_schema, table_name, row_count, bytes / 1073741824.0 AS size_gb
FROM table_storage WHERE deleted IS NULL AND row_count > 10000000 AND clustering_key IS NULL
ORDER BY bytes DESC NULLS LAST, table_id LIMIT 20
