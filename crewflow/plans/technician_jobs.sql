-- Each technician's job ids ascending and their count.
SELECT t.id AS technician_id,
       coalesce((SELECT list_sort(list(j.id)) FROM jobs j WHERE j.assigned_technician_id = t.id),
                CAST([] AS BIGINT[])) AS job_ids,
       (SELECT count(*) FROM jobs j WHERE j.assigned_technician_id = t.id) AS job_count
FROM technicians t
