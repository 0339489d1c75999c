-- Each technician's usable ping with the greatest (ts, seq).
WITH p AS (SELECT DISTINCT seq, ts, technician_id, lat, lon, source FROM positions
           WHERE lat IS NOT NULL AND lon IS NOT NULL
             AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY technician_id ORDER BY ts DESC, seq DESC) AS rn
                     FROM p) WHERE rn = 1)
SELECT t.id AS technician_id, w.lat, w.lon, w.source, w.ts, w.seq
FROM technicians t LEFT JOIN w ON w.technician_id = t.id
