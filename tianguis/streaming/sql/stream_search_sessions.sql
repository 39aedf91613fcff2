WITH gaps AS (
    SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY visitor_id ORDER BY requested_at) AS silence
    FROM $parse_search_log WHERE visitor_id IS NOT NULL AND requested_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence >= INTERVAL 30 MINUTE)
                  OVER (PARTITION BY visitor_id ORDER BY requested_at) AS number
    FROM gaps
)
SELECT visitor_id, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS n_calls,
       count(*) FILTER (route = 'search') AS n_searches, count(DISTINCT upper(actividad_to_search)) AS n_terms
FROM numbered
GROUP BY visitor_id, number
