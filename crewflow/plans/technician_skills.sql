-- Each technician's distinct comma-separated skill tokens, untrimmed.
SELECT DISTINCT id AS technician_id, unnest(string_split(skills, ',')) AS skill
FROM technicians
WHERE skills IS NOT NULL
