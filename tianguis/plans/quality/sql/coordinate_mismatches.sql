WITH located AS (FROM $directory_once JOIN $directory_points USING (estab_id)), pairs AS (
    SELECT estab_id, reading, geom_lat AS lat1, geom_lon AS lon1,
           CASE reading WHEN 'swapped' THEN longitud ELSE latitud END AS lat2,
           CASE reading WHEN 'swapped' THEN latitud WHEN 'lost_sign' THEN -longitud ELSE longitud END AS lon2
    FROM located, (VALUES ('as_stored'), ('swapped'), ('lost_sign')) AS readings(reading)
    WHERE abs(lat2) <= 90 AND abs(lon2) <= 180
), agreeing AS (
    SELECT estab_id, list(reading) AS readings FROM $measured_pairs WHERE distance_km <= 0.1 GROUP BY ALL
)
SELECT estab_id,
       CASE WHEN coalesce(isnan(latitud), true) OR coalesce(isnan(longitud), true) THEN 'missing'
            WHEN list_contains(readings, 'swapped') THEN 'swapped'
            WHEN list_contains(readings, 'lost_sign') THEN 'lost_sign' ELSE 'apart' END AS problem,
       geom_lat, geom_lon
FROM located LEFT JOIN agreeing USING (estab_id)
WHERE NOT list_contains(coalesce(readings, []), 'as_stored')
