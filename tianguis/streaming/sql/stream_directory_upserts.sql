SELECT estab_id, nom_estab, codigo_act, per_ocu, cod_postal, cve_ent, last_update_id FROM $merge_directory_updates
