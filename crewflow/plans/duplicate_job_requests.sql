-- Identical valid create-job calls made more than once.
SELECT customer_name, location, required_skill, count(*) AS requests,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM job_requests
WHERE customer_name IS NOT NULL AND location IS NOT NULL AND required_skill IS NOT NULL
GROUP BY customer_name, location, required_skill HAVING count(*) >= 2
