SELECT request_id, 'search' AS layer, origin_lat AS lat, origin_lon AS lon, radius_km * 1000 AS radius_m
FROM $validate_requests WHERE status = 'ok'
UNION ALL
SELECT request_id, 'postal', latitud, longitud, 1000 FROM $request_catchments
