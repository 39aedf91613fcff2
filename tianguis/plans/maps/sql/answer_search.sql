WITH search_requests AS (SELECT 0 AS request_id, '01000' AS codigo_postal, '10' AS radio, 'cafe' AS actividad_to_search),
sections AS (
    SELECT layer AS section, lat, lon AS lng, title, label FROM $map_markers WHERE layer <> 'origin'
    UNION ALL BY NAME
    SELECT 'catalog' AS section, latitud AS lat, longitud AS lng, postal_code, state FROM $lookup_postal_codes
    UNION ALL BY NAME
    SELECT 'search' AS section, origin_lat AS lat, origin_lon AS lng,
           CASE status WHEN 'ok' THEN 'C.P. 01000' END AS title, CASE status WHEN 'ok' THEN 10000e0 END AS radius_m
    FROM $validate_requests
)
SELECT (SELECT status FROM $dominant_activities) AS status, * FROM sections
