-- Distinct commands per UTC day and action.
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, action, count(*) AS commands
FROM (SELECT DISTINCT seq, ts, action FROM commands) c
GROUP BY 1, 2
