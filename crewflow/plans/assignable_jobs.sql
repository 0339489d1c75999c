-- Jobs whose status is exactly 'pending'.
SELECT id, customer_name, location, required_skill, status, assigned_technician_id FROM jobs
WHERE status = 'pending'
