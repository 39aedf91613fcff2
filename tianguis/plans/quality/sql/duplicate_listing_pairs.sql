WITH listings AS (
    SELECT estab_id, codigo_act, trim(folded_name, ' ') AS name, x, y
    FROM $directory_once JOIN $directory_points USING (estab_id) WHERE name <> ''
), near AS MATERIALIZED (
    SELECT a.estab_id AS estab_id_a, b.estab_id AS estab_id_b, a.name AS name_a, b.name AS name_b,
           sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance_m
    FROM listings a JOIN listings b ON a.codigo_act = b.codigo_act AND a.estab_id < b.estab_id
    WHERE distance_m <= 50
)
-- DuckDB's levenshtein counts bytes, so the one edit is tried at every character instead.
SELECT estab_id_a, estab_id_b, (name_a <> name_b)::INT AS n_edits, distance_m
FROM near
WHERE list_bool_or(list_transform(range(length(name_a) + 1), lambda i: left(name_a, i) = left(name_b, i) AND (
    substr(name_a, i + 2) IN (substr(name_b, i + 1), substr(name_b, i + 2))
    OR substr(name_a, i + 1) = substr(name_b, i + 2))))
