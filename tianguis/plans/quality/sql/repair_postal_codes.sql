WITH catalog AS (FROM $catalog_rows WHERE postal_code IS NOT NULL),
lost AS (FROM $directory_once ANTI JOIN catalog USING (postal_code)), pairs AS (
    SELECT estab_id, c.postal_code, e.latitud AS lat1, e.longitud AS lon1, c.latitud AS lat2, c.longitud AS lon2
    FROM lost e JOIN catalog c ON c.latitud BETWEEN e.latitud - 0.2 AND e.latitud + 0.2
    WHERE e.has_position AND c.has_position AND $sphere_km <= 21
)
SELECT estab_id, cod_postal, nearby.postal_code, distance_km
FROM lost LEFT JOIN (FROM $measured_pairs WHERE distance_km <= 20) nearby USING (estab_id)
QUALIFY row_number() OVER (PARTITION BY estab_id ORDER BY distance_km, nearby.postal_code) = 1
