WITH catalog AS $catalog_rows, pairs AS (
    SELECT postal_code, origin_lat AS lat1, origin_lon AS lon1, latitud AS lat2, longitud AS lon2
    FROM catalog JOIN $code_origins USING (postal_code) WHERE has_position
)
SELECT postal_code, count(*) AS n_rows, count(DISTINCT (latitud, longitud)) FILTER (has_position) AS n_centroids,
       count(DISTINCT state) AS n_states,
       postal_code IN (SELECT postal_code FROM $measured_pairs WHERE distance_km > 1) AS is_scattered,
       coalesce(max(n), 0) AS n_establishments
FROM catalog LEFT JOIN (SELECT postal_code, count(*) AS n FROM $directory_once GROUP BY ALL) USING (postal_code)
WHERE postal_code IS NOT NULL
GROUP BY postal_code
