WITH areas AS (
    SELECT request_id, list(DISTINCT state) AS states, list(DISTINCT postal_code) AS codes
    FROM $request_catchments GROUP BY ALL
)
SELECT request_id, update_id, estab_id,
       CASE WHEN upper(nom_estab) LIKE '%' || upper(actividad_to_search) || '%'
            THEN 'match' ELSE 'competitor' END AS role,
       nom_estab, changed_at
FROM search_requests JOIN areas USING (request_id) JOIN $dominant_activities USING (request_id)
JOIN $valid_updates ON contains(codigo_act, winner)
WHERE change_type = 'open' AND geometry_wkt IS NOT NULL AND nom_estab IS NOT NULL
  AND list_contains(states, cve_ent)
  AND list_contains(codes, CASE WHEN regexp_full_match(cod_postal, ' *[0-9]{1,9} *') THEN cod_postal::INT END)
