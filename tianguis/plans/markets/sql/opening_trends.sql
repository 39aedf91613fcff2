WITH yearly AS $yearly_openings, filled AS (
    SELECT cve_ent, sector, year, coalesce(n, 0) AS n_new
    FROM (SELECT cve_ent, sector, unnest(range(min(year), max(year) + 1))::INT AS year
          FROM yearly GROUP BY cve_ent, sector)
    LEFT JOIN yearly USING (cve_ent, sector, year)
)
SELECT *, (sum(n_new) OVER in_order)::BIGINT AS n_cumulative,
       (n_new - lag(n_new) OVER in_order) / nullif(lag(n_new) OVER in_order, 0) AS growth
FROM filled
WINDOW in_order AS (PARTITION BY cve_ent, sector ORDER BY year)
