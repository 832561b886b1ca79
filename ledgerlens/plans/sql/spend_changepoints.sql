-- First step-up day in April 2025 per series (TOTAL, each pool, each service), each zero-filled over its own range.
WITH m AS (
  SELECT DISTINCT ON (entity_id, start_time) * FROM metering_history
  WHERE start_time >= TIMESTAMP '2025-02-25' AND start_time < TIMESTAMP '2025-05-01'),
s AS (
  SELECT 'TOTAL' AS scope, 'TOTAL' AS key, CAST(start_time AS DATE) AS d, credits_used FROM m
  UNION ALL SELECT 'POOL', name, CAST(start_time AS DATE), credits_used FROM m WHERE service_type = 'WAREHOUSE_METERING'
  UNION ALL SELECT 'SERVICE', service_type, CAST(start_time AS DATE), credits_used FROM m),
daily AS (SELECT scope, key, d, SUM(credits_used) AS v FROM s WHERE key IS NOT NULL GROUP BY ALL),
b AS (SELECT scope, key, MIN(d) AS lo, MAX(d) AS hi FROM daily GROUP BY ALL),
grid AS (SELECT scope, key, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
f AS (SELECT grid.scope, grid.key, grid.d, COALESCE(daily.v, 0)::DOUBLE AS v FROM grid LEFT JOIN daily USING (scope, key, d)),
st AS (
  SELECT scope, key, d, v,
    CASE WHEN COUNT(v) OVER w >= 14 THEN quantile_cont(v, 0.5) OVER w END AS med,
    CASE WHEN COUNT(v) OVER w >= 14 THEN stddev_samp(v) OVER w END AS sd
  FROM f WINDOW w AS (PARTITION BY scope, key ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
z AS (
  SELECT *, CASE WHEN sd <> 0 THEN (v - med) / sd END AS z,
            CASE WHEN med > 0 THEN (v - med) / med END AS jump
  FROM st),
hits AS (SELECT * FROM z WHERE d >= DATE '2025-04-01' AND med >= 0.25 AND (z > 2 OR jump > 0.5))
SELECT scope, key, d AS change_date, med AS baseline, v AS observed, ROUND(jump * 100, 1) AS jump_pct, z
FROM hits QUALIFY row_number() OVER (PARTITION BY scope, key ORDER BY d) = 1
