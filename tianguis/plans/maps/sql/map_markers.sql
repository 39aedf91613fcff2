SELECT request_id, role AS layer, latitud AS lat, longitud AS lon, nom_estab AS title, cod_postal AS label,
       CASE role WHEN 'match' THEN 'blue' ELSE 'red' END AS color,
       CASE role WHEN 'match' THEN 'star' ELSE 'warning-sign' END AS icon
FROM $standing_hits
UNION ALL
SELECT request_id, 'postal', latitud, longitud, 'CP ' || postal_code, 'CP ' || postal_code, 'yellow', NULL
FROM $request_catchments
UNION ALL
SELECT request_id, 'origin', origin_lat, origin_lon, 'C.P. ' || codigo_postal, NULL, 'green', 'info-sign'
FROM $validate_requests JOIN search_requests USING (request_id)
WHERE status = 'ok'
