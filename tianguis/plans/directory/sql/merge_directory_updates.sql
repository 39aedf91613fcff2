WITH deciding AS (
    FROM $valid_updates QUALIFY row_number() OVER (PARTITION BY estab_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT estab_id, nom_estab, raz_social, codigo_act, per_ocu, cod_postal, cve_ent, fecha_alta, x, y,
       update_id AS last_update_id
FROM deciding LEFT JOIN $update_points USING (update_id)
WHERE change_type <> 'close'
UNION ALL
SELECT estab_id, nom_estab, raz_social, codigo_act, per_ocu, cod_postal, cve_ent, fecha_alta, x, y, NULL
FROM $directory_once LEFT JOIN $directory_points USING (estab_id)
WHERE estab_id NOT IN (SELECT estab_id FROM deciding)
