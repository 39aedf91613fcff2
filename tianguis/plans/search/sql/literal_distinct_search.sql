WITH needles AS (SELECT request_id, upper(actividad_to_search) AS needle FROM search_requests),
named AS (SELECT *, upper(nom_estab) AS name FROM $directory_once)
FROM $plain_text_hits
