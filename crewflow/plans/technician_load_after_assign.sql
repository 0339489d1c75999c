-- Open jobs per technician after every pending job got its skill's winner.
WITH w AS (
  SELECT j.*,
         (SELECT min(t.id) FROM technicians t
           WHERE list_contains(string_split(t.skills, ','), j.required_skill)) AS winner
  FROM jobs j
), after AS (
  SELECT CASE WHEN status = 'pending' AND winner IS NOT NULL THEN 'assigned' ELSE status END AS status,
         CASE WHEN status = 'pending' AND winner IS NOT NULL THEN winner
              ELSE assigned_technician_id END AS tech
  FROM w
)
SELECT t.id AS technician_id,
       (SELECT count(*) FROM after a
         WHERE a.tech = t.id AND a.status IN ('assigned', 'in_progress')) AS open_jobs
FROM technicians t
