-- Items clicked an odd number of times, ordered by their last click.
WITH t AS (SELECT DISTINCT seq, user_id, facet, item FROM toggles WHERE item IS NOT NULL),
i AS (SELECT user_id, facet, item, count(*) AS n, max(seq) AS last FROM t GROUP BY user_id, facet, item)
SELECT user_id, facet,
       coalesce(list(item ORDER BY last) FILTER (WHERE n % 2 = 1), CAST([] AS VARCHAR[])) AS items
FROM i GROUP BY user_id, facet
