WITH edition AS $ingest_directory_download, compared AS (
    SELECT estab_id, s.cve_ent AS old_state, n.cve_ent AS new_state, concat_ws(',',
        CASE WHEN coalesce(s.nom_estab, '') <> coalesce(n.nom_estab, '') THEN 'nom_estab' END,
        CASE WHEN coalesce(s.raz_social, '') <> coalesce(n.raz_social, '') THEN 'raz_social' END,
        CASE WHEN coalesce(s.codigo_act, '') <> coalesce(n.codigo_act, '') THEN 'codigo_act' END,
        CASE WHEN coalesce(s.per_ocu, '') <> coalesce(n.per_ocu, '') THEN 'per_ocu' END,
        CASE WHEN coalesce(s.cod_postal, '') <> coalesce(n.cod_postal, '') THEN 'cod_postal' END,
        CASE WHEN s.cve_ent <> n.cve_ent THEN 'cve_ent' END,
        CASE WHEN s.latitud IS DISTINCT FROM n.latitud THEN 'latitud' END,
        CASE WHEN s.longitud IS DISTINCT FROM n.longitud THEN 'longitud' END) AS fields
    FROM (SELECT DISTINCT * FROM establishments) s FULL JOIN edition n USING (estab_id)
)
SELECT estab_id, 'added' AS change, NULL::VARCHAR AS changed_fields, new_state AS cve_ent
FROM compared WHERE old_state IS NULL
UNION ALL
SELECT estab_id, 'removed', NULL, old_state FROM compared
WHERE new_state IS NULL AND old_state IN (SELECT cve_ent FROM edition)
UNION ALL
SELECT estab_id, 'changed', fields, new_state FROM compared
WHERE old_state IS NOT NULL AND new_state IS NOT NULL AND fields <> ''
