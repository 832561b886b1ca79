-- Tables recorded as fully refreshed, with reasons.
SELECT name, refresh_mode_reason, COUNT(*) AS refreshes FROM refresh_history WHERE refresh_mode = 'FULL' GROUP BY 1, 2
