WITH asks AS (
    SELECT row_number() OVER (ORDER BY r.request_id, km) AS request_id, r.request_id AS swept_id, km,
           postal_code::VARCHAR AS codigo_postal, km::VARCHAR AS radio, term AS actividad_to_search
    FROM $validate_requests r, range(1, 21) AS radii(km)
    WHERE status = 'ok'
), catchment AS $asked_catchments, winners AS $asked_winners, areas AS (
    SELECT request_id, count(DISTINCT postal_code) AS n_postal_codes, count(DISTINCT state) AS n_states
    FROM catchment GROUP BY ALL
), found AS (
    SELECT request_id, count(DISTINCT estab_id) FILTER (role = 'match') AS matches,
           count(DISTINCT estab_id) FILTER (role = 'competitor') AS competitors
    FROM $asked_hits GROUP BY ALL
)
SELECT swept_id AS request_id, km::INT AS radius_km, n_postal_codes, n_states, winner,
       coalesce(matches, 0) AS n_matches, coalesce(competitors, 0) AS n_competitors
FROM asks JOIN areas USING (request_id) LEFT JOIN winners USING (request_id) LEFT JOIN found USING (request_id)
