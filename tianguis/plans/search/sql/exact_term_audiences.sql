-- The true counts that the audience estimates aim at.
SELECT term, week_start, count(*) AS n_searches, count(DISTINCT visitor_id) AS n_visitors
FROM (SELECT *, date_trunc('week', requested_at)::DATE AS week_start FROM $logged_searches)
WHERE visitor_id IS NOT NULL AND requested_at IS NOT NULL
GROUP BY GROUPING SETS ((term, week_start), (term))
