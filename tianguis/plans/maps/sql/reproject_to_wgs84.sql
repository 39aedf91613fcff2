SELECT estab_id, geom_lat, geom_lon, 4326 AS srid FROM establishments JOIN $directory_points USING (estab_id)
