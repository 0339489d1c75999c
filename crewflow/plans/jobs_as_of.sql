-- Snapshot rows overlaid by each id's newest change with ts at or before 2026-03-15 UTC.
WITH c AS (SELECT DISTINCT * FROM job_changes WHERE ts <= TIMESTAMPTZ '2026-03-15 00:00:00+00'),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rn FROM c)
      WHERE rn = 1)
SELECT coalesce(w.id, j.id) AS id,
       CASE WHEN w.id IS NULL THEN j.customer_name ELSE w.customer_name END AS customer_name,
       CASE WHEN w.id IS NULL THEN j.location ELSE w.location END AS location,
       CASE WHEN w.id IS NULL THEN j.required_skill ELSE w.required_skill END AS required_skill,
       CASE WHEN w.id IS NULL THEN j.status ELSE w.status END AS status,
       CASE WHEN w.id IS NULL THEN j.assigned_technician_id ELSE w.assigned_technician_id END
         AS assigned_technician_id,
       CASE WHEN w.id IS NULL THEN j.time_window_start ELSE w.time_window_start END AS time_window_start
FROM jobs j FULL JOIN w ON w.id = j.id
