-- Gaps between successive successful refreshes and share of time within the goal.
WITH ok AS (SELECT * FROM refresh_history WHERE state = 'SUCCEEDED' AND refresh_end_time IS NOT NULL),
g AS (
  SELECT name, MAX(target_lag_sec) OVER (PARTITION BY name) AS goal,
         epoch_us(refresh_end_time - lag(refresh_end_time) OVER (PARTITION BY name ORDER BY refresh_end_time)) / 1e6 AS gap
  FROM ok),
p AS (
  SELECT name, MAX(goal) AS target_lag_sec, COUNT(gap) AS n, AVG(gap) AS mean_gap_s, MAX(gap) AS max_gap_s,
         SUM(gap) AS total, SUM(CASE WHEN gap IS NOT NULL THEN LEAST(gap, goal::DOUBLE) END) AS within
  FROM g GROUP BY 1)
SELECT name, target_lag_sec, mean_gap_s, max_gap_s,
       CASE WHEN total = 0 THEN 1.0 ELSE within / total END AS attainment,
       (CASE WHEN total = 0 THEN 1.0 ELSE within / total END) < 1 AS breach
FROM p WHERE n >= 1
