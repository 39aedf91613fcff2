SELECT request_id, layer, (place + 99) // 100 AS page,
       list({'lat': lat, 'lng': lon, 'title': title, 'label': label} ORDER BY place) AS markers
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY request_id, layer ORDER BY lat NULLS FIRST, lon NULLS FIRST, title NULLS FIRST, label NULLS FIRST
    ) AS place
    FROM $map_markers
    WHERE layer <> 'origin'
)
GROUP BY ALL
