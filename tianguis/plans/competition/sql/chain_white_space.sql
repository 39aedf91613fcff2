WITH once AS $directory_once, candidates AS (
    SELECT owner, cve_ent, cve_mun, count(*) AS n_establishments,
           count(*) FILTER (codigo_act = main_activity) AS n_rivals,
           n_establishments / (n_rivals + 1) AS score
    FROM $chain_footprints
    JOIN (SELECT DISTINCT owner, cve_ent FROM once) USING (owner)
    JOIN (SELECT cve_ent, cve_mun, codigo_act FROM once) USING (cve_ent)
    WHERE main_activity IS NOT NULL AND cve_mun IS NOT NULL
    GROUP BY owner, cve_ent, cve_mun
)
SELECT owner, (row_number() OVER (PARTITION BY owner ORDER BY score DESC, cve_ent, cve_mun))::INT AS site_rank,
       cve_ent, cve_mun, n_establishments, n_rivals, score
FROM candidates ANTI JOIN once USING (owner, cve_ent, cve_mun)
QUALIFY site_rank <= 5
