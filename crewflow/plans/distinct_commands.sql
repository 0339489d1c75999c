-- The command log with redelivered copies removed.
SELECT DISTINCT seq, ts, job_id, action, technician_id FROM commands
