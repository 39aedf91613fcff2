-- The ranked votes of the requests in "asks", whose catchment rows are in "catchment".
WITH voters AS (
    SELECT term, cve_ent, codigo_act
    FROM (SELECT DISTINCT actividad_to_search AS term, '%' || upper(term) || '%' AS pattern FROM asks)
    JOIN (SELECT *, upper(nom_estab) AS name FROM establishments) ON name LIKE pattern
    WHERE geometry IS NOT NULL AND codigo_act IS NOT NULL
)
SELECT request_id, codigo_act, count(*) AS votes,
       (row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, codigo_act))::INT AS activity_rank
FROM asks
JOIN (SELECT DISTINCT request_id, state FROM catchment) USING (request_id)
JOIN voters ON term = actividad_to_search AND cve_ent = state
GROUP BY request_id, codigo_act
