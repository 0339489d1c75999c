-- Distinct usable, non-(0, 0) pings of known technicians.
SELECT DISTINCT seq, ts, technician_id, lat, lon, source, accuracy_m FROM positions
WHERE lat IS NOT NULL AND lon IS NOT NULL
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  AND NOT (lat = 0 AND lon = 0)
  AND technician_id IN (SELECT id FROM technicians)
