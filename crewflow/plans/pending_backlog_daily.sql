-- For every day, the latest state of every job before the next midnight, counted if pending.
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2026-03-01', greatest(DATE '2026-03-01', coalesce(
                  (SELECT max(CAST(ts AT TIME ZONE 'UTC' AS DATE)) FROM job_changes), DATE '2026-03-01')),
                  INTERVAL 1 DAY)) AS DATE) AS day),
states AS (SELECT id, DATE '2026-03-01' AS since, NULL AS ts, -1 AS seq, status FROM jobs
           UNION ALL SELECT DISTINCT id, CAST(ts AT TIME ZONE 'UTC' AS DATE), ts, seq, status FROM job_changes),
last AS (SELECT day, id, status, row_number() OVER (PARTITION BY day, id ORDER BY ts DESC NULLS LAST, seq DESC) AS rn
         FROM days JOIN states ON since <= day)
SELECT day, count(id) FILTER (status = 'pending' AND rn = 1) AS pending_jobs
FROM days LEFT JOIN last USING (day) GROUP BY day
