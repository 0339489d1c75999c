-- Jobs in two regions, of two job types, held by a technician named like technician 1 or 2.
WITH names AS (SELECT name FROM technicians WHERE id IN (1, 2) AND name IS NOT NULL)
SELECT id, customer_name, location, required_skill, status, assigned_technician_id
FROM jobs j
WHERE location IN ('Harrow Flats', 'Quarry Ridge')
  AND required_skill IN ('hvac', 'plumbing')
  AND ((SELECT count(*) FROM names) = 0
       OR EXISTS (SELECT 1 FROM technicians t
                  WHERE t.id = j.assigned_technician_id AND t.name IN (SELECT name FROM names)))
