-- Technician names with their 1-based rank by id (name breaks ties, nulls first).
SELECT row_number() OVER (ORDER BY id, name NULLS FIRST) AS position, name FROM technicians
