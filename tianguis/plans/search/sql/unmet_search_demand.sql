SELECT postal_code, term, count(*) AS n_searches, count(*) FILTER (n_matches = 0) AS n_unmet,
       count(DISTINCT visitor_id) FILTER (n_matches = 0) AS n_visitors
FROM $logged_searches JOIN $replay_search_log USING (log_id)
WHERE status IN ('ok', 'no_match')
GROUP BY postal_code, term
HAVING n_unmet > 0
