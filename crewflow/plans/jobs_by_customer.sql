-- Jobs per exact customer name, total and open.
SELECT customer_name, count(*) AS jobs,
       count(*) FILTER (WHERE status IN ('pending', 'assigned', 'in_progress')) AS open_jobs
FROM jobs GROUP BY customer_name
