-- For each new job, the first call that could move it out of pending, looked up call by call.
WITH created AS (SELECT seq, ts, required_skill,
                        (SELECT coalesce(max(id), 0) FROM jobs) + row_number() OVER (ORDER BY seq) AS job_id
                 FROM job_requests
                 WHERE customer_name IS NOT NULL AND location IS NOT NULL AND required_skill IS NOT NULL),
people AS (SELECT id, skills, -1 AS since FROM technicians
           UNION ALL
           SELECT (SELECT coalesce(max(id), 0) FROM technicians) + row_number() OVER (ORDER BY seq), skills, seq
           FROM technician_requests WHERE name IS NOT NULL AND location IS NOT NULL AND skills IS NOT NULL),
held AS (SELECT skill, min(since) AS since
         FROM (SELECT unnest(string_split(skills, ',')) AS skill, since FROM people) GROUP BY skill),
calls AS (SELECT DISTINCT n.seq, n.ts, n.created_seq, n.action
          FROM new_job_commands n JOIN created c ON c.seq = n.created_seq AND n.seq > c.seq
          LEFT JOIN held h ON h.skill = c.required_skill
          LEFT JOIN people p ON p.id = n.technician_id
          WHERE n.action = 'cancel' OR (n.action = 'assign' AND h.since < n.seq)
             OR (n.action = 'manual_assign' AND p.since < n.seq)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY created_seq ORDER BY seq) AS rn FROM calls)
           WHERE rn = 1 AND action <> 'cancel')
SELECT c.seq AS created_seq, c.job_id, c.ts AS created_ts, f.ts AS assigned_ts,
       (epoch_us(f.ts) - epoch_us(c.ts)) / 60000000.0 AS minutes_to_assign
FROM created c LEFT JOIN firsts f ON f.created_seq = c.seq
