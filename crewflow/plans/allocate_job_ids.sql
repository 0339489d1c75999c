-- Valid create-job calls numbered after the largest job id, by seq.
SELECT seq, (SELECT coalesce(max(id), 0) FROM jobs) + row_number() OVER (ORDER BY seq) AS id
FROM job_requests
WHERE customer_name IS NOT NULL AND location IS NOT NULL AND required_skill IS NOT NULL
