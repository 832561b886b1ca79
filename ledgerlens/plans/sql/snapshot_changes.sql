-- Inserts and deletes between order state before 2025-03-01 ingestion and now.
WITH l AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) = 1), o AS (SELECT * FROM shop_orders WHERE ingested_at < TIMESTAMP '2025-03-01' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) = 1)
(SELECT *, 'insert' AS op FROM (SELECT * FROM l EXCEPT ALL SELECT * FROM o))
UNION ALL
(SELECT *, 'delete' AS op FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM l))
