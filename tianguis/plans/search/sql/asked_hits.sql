-- The directory rows found by the requests in "asks", given their "catchment" and "winners".
SELECT request_id, winner, e.*,
       CASE WHEN upper(nom_estab) LIKE '%' || upper(actividad_to_search) || '%'
            THEN 'match' ELSE 'competitor' END AS role
FROM asks
JOIN winners USING (request_id)
JOIN (SELECT request_id, list(DISTINCT state) AS states FROM catchment GROUP BY ALL) USING (request_id)
JOIN catchment c USING (request_id)
JOIN $directory_rows e ON e.postal_code = c.postal_code
WHERE geometry IS NOT NULL AND nom_estab IS NOT NULL AND list_contains(states, cve_ent) AND contains(codigo_act, winner)
