-- Pools whose median gap from the last statement end to an automatic suspend exceeds 300 s.
WITH q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY loaded_at DESC, query_parameterized_hash ASC NULLS LAST, warehouse_name ASC NULLS LAST, warehouse_size ASC NULLS LAST, database_name ASC NULLS LAST, schema_name ASC NULLS LAST, rows_produced ASC NULLS LAST, execution_status ASC NULLS LAST, user_name ASC NULLS LAST, execution_time ASC NULLS LAST) = 1),
ends AS (SELECT warehouse_name, end_time FROM q WHERE warehouse_name IS NOT NULL),
sus AS (SELECT warehouse_name, "timestamp" AS t FROM warehouse_events
        WHERE upper(event_name) LIKE '%SUSPEND%' AND upper(event_reason) LIKE '%AUTOSUSPEND%'
          AND (event_state IS NULL OR upper(event_state) <> 'STARTED')),
gaps AS (SELECT sus.warehouse_name, epoch(sus.t) - epoch(ends.end_time) AS s
         FROM sus ASOF JOIN ends ON sus.warehouse_name = ends.warehouse_name AND sus.t >= ends.end_time),
obs AS (SELECT warehouse_name, quantile_cont(s, 0.5) AS auto_suspend_s, COUNT(*) AS suspends FROM gaps GROUP BY 1),
sizes AS (SELECT warehouse_name, arg_max(warehouse_size, start_time) AS size FROM q WHERE warehouse_size IS NOT NULL GROUP BY 1),
ev AS (SELECT warehouse_name, arg_max(upper(event_name), ("timestamp", upper(event_name))) AS e FROM warehouse_events
       WHERE regexp_matches(upper(event_name), 'RESUME_WAREHOUSE|SUSPEND_WAREHOUSE') GROUP BY 1),
pools AS (SELECT COALESCE(ev.warehouse_name, sizes.warehouse_name) AS name, sizes.size,
                 CASE WHEN ev.e LIKE '%RESUME%' THEN 'STARTED' WHEN ev.e IS NOT NULL THEN 'SUSPENDED' END AS state
          FROM ev FULL JOIN sizes USING (warehouse_name))
SELECT pools.name, pools.size, pools.state, obs.auto_suspend_s, obs.suspends, NULL::TIMESTAMP AS deleted,
       CASE pools.size WHEN 'X-Small' THEN 1.0 WHEN 'Small' THEN 2.0 WHEN 'Medium' THEN 4.0 WHEN 'Large' THEN 8.0 WHEN 'X-Large' THEN 16.0
         WHEN '2X-Large' THEN 32.0 WHEN '3X-Large' THEN 64.0 WHEN '4X-Large' THEN 128.0 ELSE 0.0 END AS credits_per_hour
FROM pools JOIN obs ON obs.warehouse_name = pools.name WHERE obs.auto_suspend_s > 300
