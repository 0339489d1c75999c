-- Open jobs with a cancel call become cancelled and lose their technician.
WITH c AS (SELECT j.*, status IN ('pending', 'assigned', 'in_progress')
                     AND id IN (SELECT job_id FROM commands WHERE action = 'cancel') AS hit
           FROM jobs j)
SELECT id, customer_name, location, required_skill,
       CASE WHEN hit THEN 'cancelled' ELSE status END AS status,
       CASE WHEN hit THEN NULL ELSE assigned_technician_id END AS assigned_technician_id,
       time_window_start, created_seq
FROM c
