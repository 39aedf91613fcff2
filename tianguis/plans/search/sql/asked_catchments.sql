-- The catchment rows of the requests in "asks".
WITH pairs AS (
    SELECT request_id, radius_km, c.postal_code, state,
           origin_lat AS lat1, origin_lon AS lon1, latitud AS lat2, longitud AS lon2
    FROM $checked_asks r
    JOIN $catalog_rows c ON latitud BETWEEN origin_lat - radius_km / 110 AND origin_lat + radius_km / 110
    WHERE has_position AND $sphere_km <= radius_km * 1.01
)
SELECT request_id, postal_code, state, lat2 AS latitud, lon2 AS longitud, distance_km
FROM $measured_pairs WHERE distance_km <= radius_km
