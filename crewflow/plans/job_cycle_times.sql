-- Sequential replay: each job's distinct commands are applied one at a time in
-- seq order by a recursive walk, starting from the snapshot row.
WITH RECURSIVE
held AS (SELECT DISTINCT id, unnest(string_split(skills, ',')) AS skill
         FROM technicians WHERE skills IS NOT NULL),
win AS (SELECT skill, min(id) AS w FROM held GROUP BY skill),
cmd AS (SELECT DISTINCT seq, ts, job_id, action, technician_id FROM commands),
c AS (
  SELECT cmd.*, j.id IS NOT NULL AS found, j.status AS status0, j.assigned_technician_id AS tech0,
         win.w AS winner, coalesce(cmd.technician_id IN (SELECT id FROM technicians), false) AS known,
         row_number() OVER (PARTITION BY cmd.job_id ORDER BY cmd.seq) AS rn
  FROM cmd LEFT JOIN jobs j ON j.id = cmd.job_id LEFT JOIN win ON win.skill = j.required_skill
  WHERE cmd.job_id IS NOT NULL
),
steps AS (
  SELECT DISTINCT job_id, CAST(0 AS BIGINT) AS rn, CAST(NULL AS BIGINT) AS seq, status0 AS status,
         tech0 AS tech, CAST(NULL AS INTEGER) AS code, CAST(NULL AS BIGINT) AS out_tech
  FROM c
  UNION ALL
  SELECT job_id, rn, seq,
         CASE WHEN code = 200 THEN CASE action WHEN 'start' THEN 'in_progress'
                                               WHEN 'complete' THEN 'completed'
                                               WHEN 'cancel' THEN 'cancelled'
                                               ELSE 'assigned' END
              ELSE prev_status END,
         CASE WHEN code = 200 THEN new_tech ELSE prev_tech END,
         code,
         CASE WHEN code = 200 THEN new_tech END
  FROM (
    SELECT n.job_id, n.rn, n.seq, n.action, s.status AS prev_status, s.tech AS prev_tech,
           CASE WHEN n.action = 'cancel' THEN NULL
                WHEN n.action = 'assign' THEN n.winner
                WHEN n.action IN ('manual_assign', 'reassign') THEN n.technician_id
                ELSE s.tech END AS new_tech,
           CASE WHEN n.action IS NULL
                  OR (n.action IN ('manual_assign', 'reassign') AND n.technician_id IS NULL) THEN 422
                WHEN NOT n.found THEN 400
                WHEN n.action = 'assign' AND s.status = 'pending'
                  THEN CASE WHEN n.winner IS NULL THEN 404 ELSE 200 END
                WHEN n.action = 'manual_assign' AND s.status = 'pending'
                  THEN CASE WHEN n.known THEN 200 ELSE 404 END
                WHEN n.action = 'reassign' AND s.status = 'assigned'
                  THEN CASE WHEN n.known THEN 200 ELSE 404 END
                WHEN n.action = 'start' AND s.status = 'assigned' THEN 200
                WHEN n.action = 'complete' AND s.status = 'in_progress' THEN 200
                WHEN n.action = 'cancel' AND s.status IN ('pending', 'assigned', 'in_progress') THEN 200
                ELSE 400 END AS code
    FROM steps s JOIN c n ON n.job_id = s.job_id AND n.rn = s.rn + 1
  ) x
),
outcomes AS (
  SELECT c.seq, c.job_id, c.action, CAST(s.code AS INTEGER) AS code, s.out_tech AS technician_id, c.ts
  FROM steps s JOIN c ON c.job_id = s.job_id AND c.rn = s.rn
  UNION ALL
  SELECT seq, job_id, action, CAST(422 AS INTEGER), CAST(NULL AS BIGINT), ts FROM cmd WHERE job_id IS NULL
),
ok AS (SELECT * FROM outcomes WHERE code = 200),
done AS (SELECT job_id, seq AS cseq, ts AS cts FROM ok WHERE action = 'complete'),
st AS (
  SELECT d.job_id, d.cts,
         (SELECT max(seq) FROM ok WHERE ok.job_id = d.job_id AND action = 'start' AND seq < d.cseq) AS sseq
  FROM done d
),
times AS (
  SELECT st.job_id, st.cts,
         (SELECT ts FROM ok WHERE ok.job_id = st.job_id AND ok.seq = st.sseq) AS sts,
         (SELECT ts FROM ok WHERE ok.job_id = st.job_id AND ok.seq = (
            SELECT max(seq) FROM ok o2 WHERE o2.job_id = st.job_id
              AND o2.action IN ('assign', 'manual_assign', 'reassign') AND o2.seq < st.sseq)) AS ats
  FROM st
)
SELECT job_id, CASE WHEN sts IS NOT NULL THEN ats END AS assigned_ts, sts AS started_ts, cts AS completed_ts,
       (epoch_us(cts) - epoch_us(CASE WHEN sts IS NOT NULL THEN ats END)) / 60000000.0 AS minutes_to_complete
FROM times
