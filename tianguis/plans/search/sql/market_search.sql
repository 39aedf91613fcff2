SELECT request_id, role, estab_id, clee, nom_estab, codigo_act, nombre_act, latitud, longitud,
       1 AS n_businesses, cod_postal, wkt, geom_lat, geom_lon
FROM $standing_hits LEFT JOIN $directory_points USING (estab_id)
