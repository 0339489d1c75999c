-- Held tokens whose trimmed lower-case form another distinct held token shares.
WITH pieces AS (
  SELECT DISTINCT id, unnest(string_split(skills, ',')) AS skill
  FROM technicians WHERE skills IS NOT NULL
), tokens AS (
  SELECT skill AS token, count(*) AS holders,
         lower(regexp_replace(skill, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS normalized
  FROM pieces GROUP BY skill
)
SELECT normalized, token, holders FROM tokens
WHERE normalized IN (SELECT normalized FROM tokens GROUP BY normalized HAVING count(*) >= 2)
