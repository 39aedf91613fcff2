WITH found AS (SELECT DISTINCT request_id, estab_id, role, x, y
               FROM $standing_hits JOIN $directory_points USING (estab_id))
SELECT m.request_id, m.estab_id, c.estab_id AS competitor_id, sqrt((m.x - c.x) ^ 2 + (m.y - c.y) ^ 2) AS distance_m
FROM (FROM found WHERE role = 'match') m LEFT JOIN (FROM found WHERE role = 'competitor') c USING (request_id)
QUALIFY row_number() OVER (PARTITION BY m.request_id, m.estab_id ORDER BY distance_m, c.estab_id) = 1
