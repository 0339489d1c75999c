-- Snapshot technicians plus one technician per valid create-technician call.
SELECT id, name, location, skills, created_seq FROM technicians
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM technicians) + row_number() OVER (ORDER BY seq),
       name, location, skills, seq
FROM technician_requests
WHERE name IS NOT NULL AND location IS NOT NULL AND skills IS NOT NULL
