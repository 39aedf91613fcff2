-- The single search that the find jobs run unless told otherwise.
WITH search_requests AS (SELECT 0 AS request_id, '01000' AS codigo_postal, '10' AS radio, 'cafe' AS actividad_to_search)
FROM $market_search
