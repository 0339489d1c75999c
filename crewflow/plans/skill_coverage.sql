-- Per skill demanded by pending jobs: job count, holders and lowest-id holder.
WITH demand AS (
  SELECT required_skill AS skill, count(*) AS pending_jobs FROM jobs
  WHERE status = 'pending' AND required_skill IS NOT NULL GROUP BY required_skill
)
SELECT d.skill, d.pending_jobs,
       (SELECT count(*) FROM technicians t
         WHERE list_contains(string_split(t.skills, ','), d.skill)) AS holders,
       (SELECT min(t.id) FROM technicians t
         WHERE list_contains(string_split(t.skills, ','), d.skill)) AS winner_id
FROM demand d
