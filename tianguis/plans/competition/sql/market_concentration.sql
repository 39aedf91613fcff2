WITH firms AS (
    SELECT cve_ent, codigo_act, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY cve_ent, codigo_act) AS share
    FROM $directory_once
    WHERE codigo_act IS NOT NULL
    GROUP BY cve_ent, codigo_act, owner, CASE WHEN owner IS NULL THEN estab_id END
)
SELECT cve_ent, codigo_act, sum(n)::BIGINT AS n_establishments, count(*) AS n_firms, max(share) AS top_share,
       sum(share * share) AS hhi
FROM firms
GROUP BY ALL
