-- Status moves outside the lifecycle, each change against the previous state of its job.
WITH c AS (SELECT DISTINCT seq, ts, id, status FROM job_changes),
o AS (SELECT c.*, row_number() OVER (PARTITION BY c.id ORDER BY ts, seq) AS rn,
             lag(c.status) OVER (PARTITION BY c.id ORDER BY ts, seq) AS prev
      FROM c),
m AS (SELECT o.seq, o.id, CASE WHEN rn = 1 THEN j.status ELSE prev END AS from_status, o.status AS to_status
      FROM o LEFT JOIN jobs j ON j.id = o.id)
SELECT seq, id, from_status, to_status FROM m
WHERE from_status IS DISTINCT FROM to_status
  AND NOT coalesce((from_status, to_status) IN (
        ('pending', 'assigned'), ('assigned', 'in_progress'), ('in_progress', 'completed'),
        ('pending', 'cancelled'), ('assigned', 'cancelled'), ('in_progress', 'cancelled')), false)
  AND NOT (from_status IS NULL AND to_status = 'pending')
