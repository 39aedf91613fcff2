WITH changes AS $valid_updates, versions AS (
    SELECT estab_id, change_type, update_id, changed_at, nom_estab, codigo_act, per_ocu, cod_postal, cve_ent
    FROM changes WHERE change_type <> 'close'
    UNION ALL BY NAME
    SELECT estab_id, change_type, update_id, changed_at FROM changes WHERE change_type = 'close'
    UNION ALL BY NAME
    SELECT DISTINCT estab_id, 'stored' AS change_type, nom_estab, codigo_act, per_ocu, cod_postal, cve_ent
    FROM establishments
)
SELECT estab_id, (row_number() OVER in_order)::INT AS version, change_type, update_id, changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to, nom_estab, codigo_act, per_ocu, cod_postal, cve_ent,
       valid_to IS NULL AND change_type <> 'close' AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY estab_id ORDER BY changed_at NULLS FIRST, update_id)
