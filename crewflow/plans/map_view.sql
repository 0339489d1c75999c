-- Every point placed on its tile separately at each zoom level.
WITH p AS (SELECT DISTINCT seq, ts, technician_id, lat, lon FROM positions
           WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
             AND technician_id IN (SELECT id FROM technicians)),
newest AS (SELECT *, row_number() OVER (PARTITION BY technician_id ORDER BY ts DESC, seq DESC) AS rn FROM p),
points AS (SELECT lat, lon, 1 AS job FROM job_sites JOIN jobs ON id = job_id
           WHERE status IN ('pending', 'assigned', 'in_progress')
             AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
           UNION ALL SELECT lat, lon, 0 FROM newest WHERE rn = 1),
levels AS (SELECT CAST(range AS INTEGER) AS zoom FROM range(15))
SELECT zoom,
       CAST(greatest(0, least(pow(2, zoom) - 1, floor(pow(2, zoom) * (lon + 180) / 360))) AS INTEGER) AS x,
       CAST(greatest(0, least(pow(2, zoom) - 1,
           floor(pow(2, zoom) * (1 - asinh(tan(radians(lat))) / pi()) / 2))) AS INTEGER) AS y,
       sum(job) AS jobs, sum(1 - job) AS technicians
FROM points, levels GROUP BY ALL
