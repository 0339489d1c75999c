-- Response to each distinct assign call: 400 for a missing or non-pending
-- job, 404 without a holder of its skill, else 200 for the job's first call.
WITH req AS (
  SELECT DISTINCT seq, job_id FROM commands
  WHERE action = 'assign' AND job_id IS NOT NULL
), f AS (
  SELECT r.seq, r.job_id, coalesce(j.status = 'pending', false) AS ok,
         (SELECT min(t.id) FROM technicians t
           WHERE list_contains(string_split(t.skills, ','), j.required_skill)) AS w
  FROM req r LEFT JOIN jobs j ON j.id = r.job_id
), g AS (
  SELECT *, row_number() OVER (PARTITION BY job_id, ok AND w IS NOT NULL ORDER BY seq) AS rn FROM f
), c AS (
  SELECT seq, job_id, w,
         CASE WHEN NOT ok THEN 400 WHEN w IS NULL THEN 404 WHEN rn = 1 THEN 200 ELSE 400 END AS code
  FROM g
)
SELECT seq, job_id, CAST(code AS INTEGER) AS code,
       CASE code WHEN 400 THEN 'Job not assignable' WHEN 404 THEN 'No matching technician' END AS detail,
       CASE WHEN code = 200 THEN w END AS technician_id
FROM c
