WITH uses AS (
    SELECT cve_ent, codigo_act, unnest(list_distinct(regexp_extract_all(folded_name, '[A-Z0-9]+'))) AS word
    FROM $directory_once
)
SELECT word, count(*) AS n_establishments, count(DISTINCT cve_ent) AS n_states,
       first(codigo_act ORDER BY n_alike DESC, codigo_act) AS top_activity, max(n_alike) AS top_count
FROM (SELECT *, count(codigo_act) OVER (PARTITION BY word, codigo_act) AS n_alike FROM uses)
GROUP BY word
