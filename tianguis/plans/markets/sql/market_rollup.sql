SELECT ['municipality', 'state', 'country'][1 + grouping(cve_ent) + grouping(cve_mun)] AS geo_level,
       ['activity', 'sector', 'all'][1 + grouping(sector) + grouping(codigo_act)] AS activity_level,
       cve_ent, cve_mun, sector, codigo_act, count(*) AS n_establishments, count(DISTINCT owner) AS n_owners
FROM $directory_once
GROUP BY ROLLUP (cve_ent, cve_mun), ROLLUP (sector, codigo_act)
HAVING count(*) > 0
