WITH needles AS (SELECT request_id, $folded_term AS needle FROM search_requests),
named AS (SELECT *, folded_name AS name FROM $directory_once)
SELECT request_id, estab_id, role, winner, nom_estab FROM $plain_text_hits
