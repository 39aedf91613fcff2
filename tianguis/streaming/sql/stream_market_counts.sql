WITH memberships AS (
    SELECT estab_id, cve_ent, left(codigo_act, 2) AS sector, bool_or(stored) AS was, bool_or(NOT stored) AS now
    FROM (SELECT estab_id, cve_ent, codigo_act, true AS stored FROM establishments
          UNION ALL SELECT estab_id, cve_ent, codigo_act, false FROM $merge_directory_updates)
    GROUP BY ALL
)
SELECT cve_ent, sector, count(*) FILTER (was) AS n_before, count(*) FILTER (now) AS n_now,
       count(*) FILTER (NOT was) AS n_entered, count(*) FILTER (NOT now) AS n_left
FROM memberships
GROUP BY ALL
