WITH marker_lists AS (
    SELECT request_id,
           list(marker ORDER BY place) FILTER (layer = 'match') AS matches,
           list(marker ORDER BY place) FILTER (layer = 'competitor') AS competitors,
           list(marker ORDER BY place) FILTER (layer = 'postal') AS postal_markers
    FROM (
        SELECT request_id, layer, {'lat': lat, 'lng': lon, 'title': title, 'label': label} AS marker,
               row_number() OVER (ORDER BY lat NULLS FIRST, lon NULLS FIRST,
                                           title NULLS FIRST, label NULLS FIRST) AS place
        FROM $map_markers
    )
    GROUP BY request_id
), own_rows AS (
    SELECT request_id, list({'postal_code': postal_code, 'lat': latitud, 'lng': longitud, 'state': state}
                            ORDER BY latitud NULLS FIRST, longitud NULLS FIRST, state NULLS FIRST) AS entries
    FROM $lookup_postal_codes GROUP BY request_id
)
SELECT request_id, outcome.status, radio, origin_lat, origin_lon, coalesce(entries, []) AS catalog_rows,
       coalesce(matches, []) AS matches, coalesce(competitors, []) AS competitors,
       coalesce(postal_markers, []) AS postal_markers
FROM search_requests
JOIN $validate_requests USING (request_id)
JOIN $dominant_activities outcome USING (request_id)
LEFT JOIN own_rows USING (request_id)
LEFT JOIN marker_lists USING (request_id)
