-- Jobs referred to by some command.
SELECT id, customer_name, location, required_skill, status, assigned_technician_id FROM jobs
WHERE id IN (SELECT job_id FROM commands WHERE job_id IS NOT NULL)
