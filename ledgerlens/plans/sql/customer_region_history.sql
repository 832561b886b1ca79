-- One row per customer and unbroken stretch of one region, with the time from which and until which it holds.
WITH r AS (SELECT DISTINCT customer_id, updated_at, upper(regexp_replace(region, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS region FROM shop_customers),
s AS (SELECT *, row_number() OVER w AS n, lag(region) OVER w AS old FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at, region)),
v AS (SELECT * FROM s WHERE n = 1 OR region IS DISTINCT FROM old)
SELECT customer_id, row_number() OVER w AS version, region, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at, region)
