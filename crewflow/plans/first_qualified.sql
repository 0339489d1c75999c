-- Lowest technician id holding each skill token.
WITH held AS (
  SELECT DISTINCT id, unnest(string_split(skills, ',')) AS skill
  FROM technicians WHERE skills IS NOT NULL
)
SELECT skill, min(id) AS technician_id FROM held GROUP BY skill
