SELECT request_id, postal_code, latitud AS lat, longitud AS lon,
       coalesce(matches, 0) AS n_matches, coalesce(competitors, 0) AS n_competitors
FROM $request_catchments
LEFT JOIN (
    SELECT request_id, postal_code, count(DISTINCT estab_id) FILTER (role = 'match') AS matches,
           count(DISTINCT estab_id) FILTER (role = 'competitor') AS competitors
    FROM $standing_hits GROUP BY ALL
) USING (request_id, postal_code)
WHERE postal_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id, postal_code ORDER BY latitud, longitud) = 1
