WITH asks AS (SELECT log_id AS request_id, codigo_postal, radio, actividad_to_search FROM $logged_searches),
catchment AS $asked_catchments, winners AS $asked_winners
SELECT request_id AS log_id, CASE WHEN status = 'ok' AND winner IS NULL THEN 'no_match' ELSE status END AS status,
       winner, coalesce(votes, 0) AS votes, coalesce(n_rows, 0) AS n_catchment_rows,
       coalesce(matches, 0) AS n_matches, coalesce(total - matches, 0) AS n_competitors
FROM $checked_asks
LEFT JOIN winners USING (request_id)
LEFT JOIN (SELECT request_id, count(*) AS n_rows FROM catchment GROUP BY ALL) USING (request_id)
LEFT JOIN (
    SELECT request_id, count(*) FILTER (role = 'match') AS matches, count(*) AS total FROM $asked_hits GROUP BY ALL
) USING (request_id)
