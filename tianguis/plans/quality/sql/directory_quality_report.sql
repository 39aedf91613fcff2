SELECT cve_ent, count(*) AS n_rows, count(DISTINCT estab_id) AS n_establishments,
       count(DISTINCT estab_id) FILTER (coalesce(trim(nom_estab, ' '), '') = '') AS n_blank_name,
       count(DISTINCT estab_id) FILTER (NOT regexp_full_match(coalesce(codigo_act, ''), '[0-9]{6}')) AS n_bad_activity,
       count(DISTINCT estab_id) FILTER (postal_code IS NULL) AS n_bad_postal,
       count(DISTINCT estab_id) FILTER (postal_code IS NOT NULL AND states IS NULL) AS n_unlisted_postal,
       count(DISTINCT estab_id) FILTER (NOT list_contains(states, cve_ent)) AS n_foreign_postal,
       count(DISTINCT estab_id) FILTER (NOT has_position) AS n_no_position,
       count(DISTINCT estab_id) FILTER (x IS NULL) AS n_no_point,
       count(DISTINCT estab_id) FILTER (year IS NULL) AS n_no_year
FROM $directory_rows
LEFT JOIN $directory_points USING (estab_id)
LEFT JOIN (SELECT postal_code, list(state) AS states FROM $catalog_rows GROUP BY ALL) USING (postal_code)
GROUP BY cve_ent
