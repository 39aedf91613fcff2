WITH deciding AS (
    FROM $valid_updates QUALIFY row_number() OVER (PARTITION BY estab_id ORDER BY changed_at DESC, update_id DESC) = 1
), edition AS $ingest_directory_download, refreshed AS (
    SELECT * EXCLUDE (x, y), 'download' AS source, x IS NOT NULL AS located FROM edition
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (geometry), 'stored' AS source, geometry IS NOT NULL AS located
    FROM establishments
    WHERE cve_ent NOT IN (SELECT cve_ent FROM edition) AND estab_id NOT IN (SELECT estab_id FROM edition)
), updated AS (
    FROM refreshed WHERE estab_id NOT IN (SELECT estab_id FROM deciding)
    UNION ALL BY NAME
    SELECT *, 'update' AS source, geometry_wkt IS NOT NULL AS located FROM deciding WHERE change_type <> 'close'
)
SELECT request_id, winner, role, estab_id, source, clee, nom_estab, codigo_act, nombre_act, cod_postal, cve_ent,
       latitud, longitud
FROM (WITH establishments AS (SELECT *, nullif(located, false) AS geometry FROM updated) FROM $standing_hits)
