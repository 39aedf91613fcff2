SELECT estab_id, CASE WHEN geometry IS NULL THEN 'missing' WHEN x IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
       x, y, wkt
FROM establishments LEFT JOIN $directory_points USING (estab_id)
