-- Each postal code with the codes that have a centroid within 10 km of its origin.
WITH pairs AS (
    SELECT o.postal_code AS origin_code, c.postal_code,
           origin_lat AS lat1, origin_lon AS lon1, latitud AS lat2, longitud AS lon2
    FROM $code_origins o JOIN $catalog_rows c ON latitud BETWEEN origin_lat - 0.1 AND origin_lat + 0.1
    WHERE has_position AND c.postal_code IS NOT NULL AND $sphere_km <= 11
)
SELECT DISTINCT origin_code, postal_code FROM $measured_pairs WHERE distance_km <= 10
