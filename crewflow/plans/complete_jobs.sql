-- In-progress jobs with a complete call become completed.
SELECT id, customer_name, location, required_skill,
       CASE WHEN status = 'in_progress' AND id IN (SELECT job_id FROM commands WHERE action = 'complete')
            THEN 'completed' ELSE status END AS status,
       assigned_technician_id, time_window_start, created_seq
FROM jobs
