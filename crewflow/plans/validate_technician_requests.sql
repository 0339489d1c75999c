-- 200 or 422 per create-technician call, with the missing parameter names in order.
SELECT seq,
       CAST(CASE WHEN name IS NULL OR location IS NULL OR skills IS NULL
                 THEN 422 ELSE 200 END AS INTEGER) AS code,
       list_filter([CASE WHEN name IS NULL THEN 'name' END,
                    CASE WHEN location IS NULL THEN 'location' END,
                    CASE WHEN skills IS NULL THEN 'skills' END], lambda x: x IS NOT NULL) AS missing
FROM technician_requests
