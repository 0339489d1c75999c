-- Jobs per technician in any status, zero when none.
SELECT t.id AS technician_id,
       (SELECT count(*) FROM jobs j WHERE j.assigned_technician_id = t.id) AS job_count
FROM technicians t
