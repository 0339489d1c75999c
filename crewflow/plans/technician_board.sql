-- Board technician rows in id order.
SELECT id, name, location, skills FROM technicians ORDER BY id
