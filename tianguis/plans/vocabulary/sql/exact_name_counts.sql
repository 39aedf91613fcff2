-- The true counts that the estimates of frequent names aim at.
SELECT trim(folded_name, ' ') AS name, count(*) AS n FROM $directory_once WHERE name <> '' GROUP BY name
