WITH edition AS $ingest_directory_download
SELECT estab_id, 'download' AS source, cve_ent, nom_estab, codigo_act, per_ocu, cod_postal, latitud, longitud
FROM edition
UNION ALL
SELECT DISTINCT estab_id, 'stored', cve_ent, nom_estab, codigo_act, per_ocu, cod_postal, latitud, longitud
FROM establishments
WHERE cve_ent NOT IN (SELECT cve_ent FROM edition) AND estab_id NOT IN (SELECT estab_id FROM edition)
