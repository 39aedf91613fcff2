WITH pairs AS (
    SELECT estab_id, postal_code, origin_lat AS lat1, origin_lon AS lon1, latitud AS lat2, longitud AS lon2
    FROM $directory_once JOIN $code_origins USING (postal_code) WHERE has_position
)
SELECT estab_id, postal_code, distance_km, distance_km <= 1 AS inside_circle FROM $measured_pairs
