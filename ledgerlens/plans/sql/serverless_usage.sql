-- Top 15 serverless objects per service in April 2025 with their first step-up day.
WITH m AS (
  SELECT DISTINCT ON (entity_id, start_time) * FROM metering_history
  WHERE service_type <> 'WAREHOUSE_METERING' AND name IS NOT NULL
    AND start_time >= TIMESTAMP '2025-02-25' AND start_time < TIMESTAMP '2025-05-01'),
daily AS (SELECT service_type, name, CAST(start_time AS DATE) AS d, SUM(credits_used) AS v FROM m GROUP BY ALL),
top AS (
  SELECT service_type, name, SUM(v) AS wc FROM daily WHERE d >= DATE '2025-04-01' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY service_type ORDER BY SUM(v) DESC, name) <= 15),
b AS (SELECT service_type, name, MIN(d) AS lo, MAX(d) AS hi FROM daily GROUP BY ALL),
grid AS (SELECT service_type, name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
f AS (SELECT grid.service_type, grid.name, grid.d, COALESCE(daily.v, 0)::DOUBLE AS v
      FROM grid LEFT JOIN daily USING (service_type, name, d)),
st AS (
  SELECT *, CASE WHEN COUNT(v) OVER w >= 14 THEN quantile_cont(v, 0.5) OVER w END AS med,
            CASE WHEN COUNT(v) OVER w >= 14 THEN stddev_samp(v) OVER w END AS sd
  FROM f WINDOW w AS (PARTITION BY service_type, name ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
hits AS (
  SELECT service_type, name, d, med, v, ROUND((v - med) / med * 100, 1) AS jump_pct FROM st
  WHERE d >= DATE '2025-04-01' AND med >= 0.05
    AND ((CASE WHEN sd <> 0 THEN (v - med) / sd END) > 2 OR (CASE WHEN med > 0 THEN (v - med) / med END) > 0.5)
  QUALIFY row_number() OVER (PARTITION BY service_type, name ORDER BY d) = 1)
SELECT top.service_type, top.name, top.wc::DOUBLE AS window_credits, hits.d AS change_date,
       hits.med AS baseline, hits.v AS observed, hits.jump_pct
FROM top LEFT JOIN hits USING (service_type, name)
