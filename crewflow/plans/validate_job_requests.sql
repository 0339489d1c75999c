-- 200 or 422 per create-job call, with the missing parameter names in order.
SELECT seq,
       CAST(CASE WHEN customer_name IS NULL OR location IS NULL OR required_skill IS NULL
                 THEN 422 ELSE 200 END AS INTEGER) AS code,
       list_filter([CASE WHEN customer_name IS NULL THEN 'customer_name' END,
                    CASE WHEN location IS NULL THEN 'location' END,
                    CASE WHEN required_skill IS NULL THEN 'required_skill' END], lambda x: x IS NOT NULL) AS missing
FROM job_requests
