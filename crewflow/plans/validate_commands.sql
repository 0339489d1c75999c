-- The first missing field of each distinct command, if any.
WITH c AS (SELECT DISTINCT seq, job_id, action, technician_id FROM commands),
p AS (SELECT seq, CASE WHEN job_id IS NULL THEN 'missing_job_id'
                       WHEN action IS NULL THEN 'missing_action'
                       WHEN action IN ('manual_assign', 'reassign') AND technician_id IS NULL
                         THEN 'missing_technician_id' END AS problem FROM c)
SELECT seq, problem IS NULL AS valid, problem FROM p
