-- Every job with its six public columns.
SELECT id, customer_name, location, required_skill, status, assigned_technician_id FROM jobs
