WITH presence AS (
    SELECT owner, cve_ent, cve_mun, codigo_act, count(*) OVER (PARTITION BY owner) AS n_markets
    FROM $directory_once SEMI JOIN $chain_footprints USING (owner)
    WHERE cve_mun IS NOT NULL AND codigo_act IS NOT NULL
    GROUP BY owner, cve_ent, cve_mun, codigo_act
)
SELECT a.owner AS owner_a, b.owner AS owner_b, count(*) AS n_shared,
       count(*) / (a.n_markets + b.n_markets - count(*)) AS overlap
FROM presence a JOIN presence b USING (cve_ent, cve_mun, codigo_act)
WHERE a.owner < b.owner
GROUP BY a.owner, b.owner, a.n_markets, b.n_markets
