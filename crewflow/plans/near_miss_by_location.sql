-- Near-miss jobs (see near_miss_jobs) counted per location.
SELECT location, count(*) AS jobs FROM jobs
WHERE status = 'pending' AND time_window_start IS NOT NULL
  AND time_window_start <= TIMESTAMPTZ '2026-03-01 00:00:00+00' + INTERVAL 30 MINUTE
GROUP BY location
