-- Assigned jobs with a start call become in_progress.
SELECT id, customer_name, location, required_skill,
       CASE WHEN status = 'assigned' AND id IN (SELECT job_id FROM commands WHERE action = 'start')
            THEN 'in_progress' ELSE status END AS status,
       assigned_technician_id, time_window_start, created_seq
FROM jobs
