SELECT estab_id, version, nom_estab, codigo_act, per_ocu, cod_postal, cve_ent
FROM $establishment_history
WHERE valid_from IS NULL OR valid_from <= TIMESTAMP '2025-07-01'
QUALIFY version = max(version) OVER (PARTITION BY estab_id) AND change_type <> 'close'
