SELECT update_id, x, y, CASE WHEN x IS NOT NULL THEN 6372 END AS srid
FROM directory_updates LEFT JOIN $update_points USING (update_id)
WHERE geometry_wkt IS NOT NULL
