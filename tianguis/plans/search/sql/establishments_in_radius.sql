-- The establishments whose own position is within the radius of each standing request.
WITH pairs AS (
    SELECT request_id, radius_km, term, estab_id, nom_estab, codigo_act, sector,
           origin_lat AS lat1, origin_lon AS lon1, latitud AS lat2, longitud AS lon2
    FROM $validate_requests
    JOIN $directory_once ON latitud BETWEEN origin_lat - radius_km / 110 AND origin_lat + radius_km / 110
    WHERE has_position AND $sphere_km <= radius_km * 1.01
)
FROM $measured_pairs WHERE distance_km <= radius_km
