SELECT request_id, codigo_act,
       (row_number() OVER (PARTITION BY request_id, codigo_act ORDER BY distance_km, estab_id))::INT AS place_rank,
       estab_id, nom_estab, distance_km
FROM $establishments_in_radius
WHERE sector IN ('71', '72')
QUALIFY place_rank <= 5
