SELECT owner, count(*) AS n_outlets, count(DISTINCT cve_ent) AS n_states, count(DISTINCT postal_code) AS n_postal_codes,
       first(codigo_act ORDER BY n_alike DESC, codigo_act) AS main_activity, min(year) AS first_year
FROM (SELECT *, count(codigo_act) OVER (PARTITION BY owner, codigo_act) AS n_alike FROM $directory_once)
WHERE owner IS NOT NULL
GROUP BY owner
HAVING n_outlets >= 2
