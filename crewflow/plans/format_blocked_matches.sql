-- Pending jobs that match nobody exactly but would once both sides are
-- trimmed of Unicode white space and lower-cased.
WITH pieces AS (
  SELECT DISTINCT id, unnest(string_split(skills, ',')) AS skill
  FROM technicians WHERE skills IS NOT NULL
), loose AS (
  SELECT lower(regexp_replace(skill, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS k,
         min(id) AS technician_id
  FROM pieces GROUP BY 1
)
SELECT j.id AS job_id, j.required_skill, l.technician_id
FROM jobs j
JOIN loose l
  ON lower(regexp_replace(j.required_skill, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) = l.k
WHERE j.status = 'pending' AND j.required_skill IS NOT NULL
  AND j.required_skill NOT IN (SELECT skill FROM pieces)
