-- Clean pings in time order; each leg counts for the day of its later ping.
WITH p AS (SELECT DISTINCT seq, ts, technician_id, lat, lon FROM positions
           WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
             AND technician_id IN (SELECT id FROM technicians)),
w AS (SELECT *, lag(lat) OVER o AS lat0, lag(lon) OVER o AS lon0 FROM p
      WINDOW o AS (PARTITION BY technician_id ORDER BY ts, seq))
SELECT technician_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS pings,
       coalesce(sum(2 * 6371.0088 * asin(least(1, sqrt(
           pow(sin(radians(lat - lat0) / 2), 2)
           + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))))
           FILTER (lat0 IS NOT NULL), 0) AS km
FROM w GROUP BY ALL
