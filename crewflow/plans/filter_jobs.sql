-- The three quick filters as (mode, id) rows.
SELECT 'all' AS mode, id FROM jobs
UNION ALL
SELECT 'unassigned', id FROM jobs WHERE assigned_technician_id IS NULL
UNION ALL
SELECT 'soon', id FROM jobs
WHERE status = 'pending' AND time_window_start IS NOT NULL
  AND time_window_start <= TIMESTAMPTZ '2026-03-01 00:00:00+00' + INTERVAL 30 MINUTE
