-- Each job with its technician's name, location and skills.
SELECT j.id, j.assigned_technician_id, t.name AS technician_name,
       t.location AS technician_location, t.skills AS technician_skills
FROM jobs j LEFT JOIN technicians t ON t.id = j.assigned_technician_id
