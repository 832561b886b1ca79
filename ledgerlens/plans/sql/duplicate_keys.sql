-- Trade ids on more than one row.
SELECT trade_id, COUNT(*) AS row_count FROM trades GROUP BY 1 HAVING COUNT(*) > 1
