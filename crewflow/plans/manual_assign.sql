-- Pending jobs take the technician of their earliest valid manual_assign call.
WITH calls AS (
  SELECT job_id, arg_min(technician_id, seq) AS tech FROM commands
  WHERE action = 'manual_assign' AND job_id IS NOT NULL
    AND technician_id IN (SELECT id FROM technicians)
  GROUP BY job_id
)
SELECT j.id, j.customer_name, j.location, j.required_skill,
       CASE WHEN j.status = 'pending' AND c.tech IS NOT NULL THEN 'assigned' ELSE j.status END AS status,
       CASE WHEN j.status = 'pending' AND c.tech IS NOT NULL THEN c.tech
            ELSE j.assigned_technician_id END AS assigned_technician_id,
       j.time_window_start, j.created_seq
FROM jobs j LEFT JOIN calls c ON c.job_id = j.id
