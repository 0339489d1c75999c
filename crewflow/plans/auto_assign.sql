-- Jobs after one assign call each: a pending job takes the lowest-id
-- technician whose comma-separated skills contain its skill exactly.
WITH w AS (
  SELECT j.*,
         (SELECT min(t.id) FROM technicians t
           WHERE list_contains(string_split(t.skills, ','), j.required_skill)) AS winner
  FROM jobs j
)
SELECT id, customer_name, location, required_skill,
       CASE WHEN status = 'pending' AND winner IS NOT NULL THEN 'assigned' ELSE status END AS status,
       CASE WHEN status = 'pending' AND winner IS NOT NULL THEN winner
            ELSE assigned_technician_id END AS assigned_technician_id,
       time_window_start, created_seq
FROM w
