SELECT (row_number() OVER (ORDER BY sum(n) DESC, codigo_act))::INT AS activity_rank, codigo_act,
       first(nombre_act ORDER BY nombre_act IS NULL, n DESC, nombre_act) AS nombre_act,
       sum(n)::BIGINT AS n_establishments
FROM (SELECT codigo_act, nombre_act, count(*) AS n FROM $directory_once WHERE codigo_act IS NOT NULL GROUP BY ALL)
GROUP BY codigo_act
QUALIFY activity_rank <= 10
