-- Each establishment with a point, with all of its activity within 20 km, itself included.
WITH outlets AS (SELECT estab_id, codigo_act, owner, x, y FROM $directory_once JOIN $directory_points USING (estab_id))
SELECT a.estab_id, b.estab_id AS other_id, coalesce(a.owner = b.owner, false) AS same_owner,
       sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance_m
FROM outlets a JOIN outlets b USING (codigo_act)
WHERE distance_m <= 20000
