-- Names held by at least two technicians.
SELECT name, list_sort(list(id)) AS ids, count(*) AS technicians
FROM technicians WHERE name IS NOT NULL
GROUP BY name HAVING count(*) >= 2
