-- Jobs without a technician id, whatever their status.
SELECT id, customer_name, location, required_skill, status, assigned_technician_id FROM jobs
WHERE assigned_technician_id IS NULL
