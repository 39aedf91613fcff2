SELECT cve_ent, cve_mun, codigo_act, n AS n_establishments,
       (n / sum(n) OVER town) / (sum(n) OVER (PARTITION BY codigo_act) / sum(n) OVER ()) AS location_quotient,
       (rank() OVER (town ORDER BY n DESC))::INT AS local_rank
FROM (SELECT cve_ent, cve_mun, codigo_act, count(*) AS n FROM $directory_once GROUP BY ALL)
WHERE cve_mun IS NOT NULL AND codigo_act IS NOT NULL
WINDOW town AS (PARTITION BY cve_ent, cve_mun)
