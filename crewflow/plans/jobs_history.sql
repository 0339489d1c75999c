-- States of each job in time order; a version starts where any data column differs from the state before.
WITH counted AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, ts ORDER BY seq DESC) AS rn
                                FROM job_changes) WHERE rn = 1),
states AS (SELECT id, NULL AS ts, NULL AS seq, customer_name, location, required_skill, status,
                  assigned_technician_id, time_window_start FROM jobs
           UNION ALL SELECT id, ts, seq, customer_name, location, required_skill, status,
                  assigned_technician_id, time_window_start FROM counted),
marked AS (SELECT *, row(customer_name, location, required_skill, status, assigned_technician_id, time_window_start)
                  AS image FROM states),
compared AS (SELECT *, lag(image) OVER w AS before, row_number() OVER w AS n FROM marked
             WINDOW w AS (PARTITION BY id ORDER BY ts NULLS FIRST))
SELECT id, CAST(row_number() OVER v AS INT) AS version, customer_name, location, required_skill, status,
       assigned_technician_id, time_window_start, ts AS valid_from, lead(ts) OVER v AS valid_to, seq AS change_seq
FROM compared WHERE n = 1 OR image IS DISTINCT FROM before
WINDOW v AS (PARTITION BY id ORDER BY ts NULLS FIRST)
