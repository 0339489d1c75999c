-- Commands older than the running maximum ts of earlier seqs minus one hour.
WITH c AS (SELECT DISTINCT seq, ts, job_id, action FROM commands),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 1 HOUR AS watermark_ts FROM c)
SELECT seq, job_id, action, ts, watermark_ts FROM m WHERE ts < watermark_ts
