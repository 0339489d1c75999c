-- Snapshot jobs plus one pending job per valid create-job call.
SELECT id, customer_name, location, required_skill, status, assigned_technician_id,
       time_window_start, created_seq FROM jobs
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM jobs) + row_number() OVER (ORDER BY seq),
       customer_name, location, required_skill, 'pending', CAST(NULL AS BIGINT),
       CAST(NULL AS TIMESTAMPTZ), seq
FROM job_requests
WHERE customer_name IS NOT NULL AND location IS NOT NULL AND required_skill IS NOT NULL
