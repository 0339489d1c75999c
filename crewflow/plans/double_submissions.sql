-- Jobs whose customer, location and skill equal those of the previous job by id.
WITH o AS (
  SELECT id, customer_name, location, required_skill,
         lag(id) OVER w AS previous_id, lag(customer_name) OVER w AS pc,
         lag(location) OVER w AS pl, lag(required_skill) OVER w AS ps
  FROM jobs WINDOW w AS (ORDER BY id)
)
SELECT id, previous_id, customer_name, location, required_skill FROM o
WHERE previous_id IS NOT NULL AND customer_name = pc AND location = pl AND required_skill = ps
