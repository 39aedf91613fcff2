WITH names AS (
    SELECT state AS cve_ent, d_estado AS state_name FROM $catalog_rows WHERE d_estado IS NOT NULL
    GROUP BY state, d_estado
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, d_estado) = 1
)
SELECT cve_ent, state_name, count(*) AS n_establishments, count(*) / sum(count(*)) OVER () AS share
FROM $directory_once LEFT JOIN names USING (cve_ent)
GROUP BY cve_ent, state_name
