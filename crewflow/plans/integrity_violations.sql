-- Duplicate ids, orphan technician references and missing required values.
SELECT 'jobs' AS table_name, id, 'duplicate_id' AS rule FROM jobs GROUP BY id HAVING count(*) > 1
UNION
SELECT 'technicians', id, 'duplicate_id' FROM technicians GROUP BY id HAVING count(*) > 1
UNION
SELECT 'jobs', id, 'orphan_technician' FROM jobs
WHERE assigned_technician_id IS NOT NULL AND assigned_technician_id NOT IN (SELECT id FROM technicians)
UNION
SELECT 'jobs', id, 'null_required' FROM jobs
WHERE customer_name IS NULL OR location IS NULL OR required_skill IS NULL OR status IS NULL
UNION
SELECT 'technicians', id, 'null_required' FROM technicians
WHERE name IS NULL OR location IS NULL OR skills IS NULL
