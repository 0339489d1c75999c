-- Earliest-created holder of each skill, counting valid create calls as
-- technicians created at their seq with ids after the largest snapshot id.
WITH newt AS (
  SELECT (SELECT coalesce(max(id), 0) FROM technicians) + row_number() OVER (ORDER BY seq) AS id,
         skills, seq AS created_seq
  FROM technician_requests
  WHERE name IS NOT NULL AND location IS NOT NULL AND skills IS NOT NULL
), allt AS (
  SELECT id, skills, created_seq FROM technicians
  UNION ALL SELECT id, skills, created_seq FROM newt
), pieces AS (
  SELECT DISTINCT id, created_seq, unnest(string_split(skills, ',')) AS skill
  FROM allt WHERE skills IS NOT NULL
)
SELECT skill, min(created_seq) AS first_seq, arg_min(id, created_seq) AS technician_id
FROM pieces GROUP BY skill
