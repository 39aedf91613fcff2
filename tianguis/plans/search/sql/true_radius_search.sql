SELECT request_id, estab_id,
       CASE WHEN upper(nom_estab) LIKE '%' || upper(term) || '%' THEN 'match' ELSE 'competitor' END AS role,
       distance_km, coalesce(found, false) AS in_postal_result
FROM $establishments_in_radius
JOIN $dominant_activities USING (request_id)
LEFT JOIN (SELECT DISTINCT request_id, estab_id, true AS found FROM $standing_hits) USING (request_id, estab_id)
WHERE nom_estab IS NOT NULL AND contains(codigo_act, winner)
