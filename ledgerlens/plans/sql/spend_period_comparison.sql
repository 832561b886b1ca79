-- April 2025 against the 30 days before, per service type, above a 1-credit floor.
WITH m AS (SELECT DISTINCT ON (entity_id, start_time) * FROM metering_history),
s AS (
  SELECT service_type AS key,
         COALESCE(SUM(credits_used) FILTER (WHERE start_time >= TIMESTAMP '2025-04-01'), 0) AS cur,
         COALESCE(SUM(credits_used) FILTER (WHERE start_time < TIMESTAMP '2025-04-01'), 0) AS pri
  FROM m
  WHERE start_time >= TIMESTAMP '2025-03-02' AND start_time < TIMESTAMP '2025-05-01' AND service_type IS NOT NULL
  GROUP BY 1
)
SELECT key, ROUND(cur, 2)::DOUBLE AS current_credits, ROUND(pri, 2)::DOUBLE AS prior_credits,
       ROUND(cur - pri, 2)::DOUBLE AS delta,
       CASE WHEN pri > 0 THEN ROUND((cur - pri) * 100 / pri, 2)::DOUBLE END AS pct_change
FROM s WHERE cur >= 1.0 OR pri >= 1.0
