SELECT request_id, lower(trim(correoelec, ' ')) AS email, count(DISTINCT estab_id) AS n_establishments,
       min(estab_id) AS estab_id, first(nom_estab ORDER BY estab_id) AS nom_estab
FROM $standing_hits
WHERE regexp_full_match(email, '[^ @]+@[^ @]+')
GROUP BY request_id, email
