-- Technicians whose last clean ping by 2026-03-31 UTC is over 24 hours old, or missing.
WITH p AS (SELECT technician_id, max(ts) AS last_ts FROM positions
           WHERE lat IS NOT NULL AND lon IS NOT NULL
             AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
             AND NOT (lat = 0 AND lon = 0)
             AND ts <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
           GROUP BY technician_id)
SELECT t.id AS technician_id, p.last_ts
FROM technicians t LEFT JOIN p ON p.technician_id = t.id
WHERE p.last_ts IS NULL OR p.last_ts < TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 24 HOUR
