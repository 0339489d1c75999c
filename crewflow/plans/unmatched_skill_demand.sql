-- Pending jobs nobody can take, counted per required skill.
SELECT required_skill, count(*) AS pending_jobs FROM jobs j
WHERE status = 'pending'
  AND NOT EXISTS (SELECT 1 FROM technicians t
                  WHERE list_contains(string_split(t.skills, ','), j.required_skill))
GROUP BY required_skill
