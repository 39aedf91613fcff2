WITH yearly AS $yearly_openings, filled AS (
    SELECT cve_ent, sector, year, coalesce(n, 0) AS n, max(year) OVER () + 1 AS forecast_year
    FROM (FROM (SELECT DISTINCT cve_ent, sector FROM yearly), (SELECT DISTINCT year FROM yearly))
    LEFT JOIN yearly USING (cve_ent, sector, year)
), slopes AS (
    SELECT cve_ent, sector, coalesce(median((b.n - a.n) / (b.year - a.year)) FILTER (b.year > a.year), 0) AS rise
    FROM filled a JOIN filled b USING (cve_ent, sector)
    GROUP BY ALL
)
SELECT cve_ent, sector, round(rise, 6) AS slope, forecast_year,
       round(greatest(median(n + rise * (forecast_year - year)), 0), 6) AS forecast
FROM filled JOIN slopes USING (cve_ent, sector)
GROUP BY cve_ent, sector, rise, forecast_year
