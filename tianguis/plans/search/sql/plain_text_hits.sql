-- The search without wildcards or copies, over "needles" (request_id, needle) and "named" establishments.
WITH catchment AS $request_catchments, candidates AS (
    SELECT request_id, named.*, contains(name, needle) AS matches
    FROM needles
    JOIN (SELECT DISTINCT request_id, state FROM catchment) USING (request_id)
    JOIN named ON cve_ent = state
    WHERE geometry IS NOT NULL AND name IS NOT NULL AND codigo_act IS NOT NULL
), winners AS (
    SELECT request_id, codigo_act AS winner FROM candidates WHERE matches GROUP BY request_id, codigo_act
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, codigo_act) = 1
)
SELECT request_id, estab_id, CASE WHEN matches THEN 'match' ELSE 'competitor' END AS role, winner,
       nom_estab, codigo_act, cod_postal
FROM candidates JOIN winners USING (request_id) SEMI JOIN catchment USING (request_id, postal_code)
WHERE contains(codigo_act, winner)
