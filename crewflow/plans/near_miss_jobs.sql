-- Pending jobs starting at most 30 minutes after 2026-03-01 00:00 UTC, overdue included.
SELECT id, customer_name, location, required_skill, time_window_start FROM jobs
WHERE status = 'pending' AND time_window_start IS NOT NULL
  AND time_window_start <= TIMESTAMPTZ '2026-03-01 00:00:00+00' + INTERVAL 30 MINUTE
