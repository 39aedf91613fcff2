-- The registrations of each state, sector and year.
SELECT cve_ent, sector, year, count(*) AS n
FROM $directory_once
WHERE year IS NOT NULL AND sector IS NOT NULL
GROUP BY ALL
