-- Distinct regions (locations) and job types (skills).
SELECT DISTINCT 'region' AS facet, location AS item FROM jobs WHERE location IS NOT NULL
UNION
SELECT DISTINCT 'job_type', required_skill FROM jobs WHERE required_skill IS NOT NULL
