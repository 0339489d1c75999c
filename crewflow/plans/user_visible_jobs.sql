-- Per user, jobs passing every facet the user restricts (brute force per user).
WITH t AS (SELECT DISTINCT seq, user_id, facet, item FROM toggles WHERE item IS NOT NULL),
sel AS (SELECT user_id, facet, item FROM t GROUP BY user_id, facet, item HAVING count(*) % 2 = 1),
users AS (SELECT DISTINCT user_id FROM toggles),
jt AS (SELECT j.location, j.required_skill, tt.name AS tname
       FROM jobs j LEFT JOIN technicians tt ON tt.id = j.assigned_technician_id)
SELECT u.user_id,
  (SELECT count(*) FROM jt WHERE
     (NOT EXISTS (SELECT 1 FROM sel s WHERE s.user_id = u.user_id AND s.facet = 'region')
      OR jt.location IN (SELECT item FROM sel s WHERE s.user_id = u.user_id AND s.facet = 'region'))
     AND (NOT EXISTS (SELECT 1 FROM sel s WHERE s.user_id = u.user_id AND s.facet = 'job_type')
      OR jt.required_skill IN (SELECT item FROM sel s WHERE s.user_id = u.user_id AND s.facet = 'job_type'))
     AND (NOT EXISTS (SELECT 1 FROM sel s WHERE s.user_id = u.user_id AND s.facet = 'technician')
      OR jt.tname IN (SELECT item FROM sel s WHERE s.user_id = u.user_id AND s.facet = 'technician'))
  ) AS visible_jobs
FROM users u
