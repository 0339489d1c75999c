-- Jobs per stored status.
SELECT status, count(*) AS jobs FROM jobs GROUP BY status
