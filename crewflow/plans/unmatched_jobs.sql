-- Pending jobs whose skill no technician holds (null skills included).
SELECT id, required_skill FROM jobs j
WHERE status = 'pending'
  AND NOT EXISTS (SELECT 1 FROM technicians t
                  WHERE list_contains(string_split(t.skills, ','), j.required_skill))
