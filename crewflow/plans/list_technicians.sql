-- Every technician with its four public columns.
SELECT id, name, location, skills FROM technicians
