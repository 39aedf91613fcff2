SELECT estab_id, cve_ent, sector, count(*) OVER stratum / ceil(count(*) OVER stratum / 100) AS weight
FROM $directory_once
WINDOW stratum AS (PARTITION BY cve_ent, sector)
QUALIFY row_number() OVER (stratum ORDER BY sha256(estab_id::VARCHAR)) <= ceil(count(*) OVER stratum / 100)
