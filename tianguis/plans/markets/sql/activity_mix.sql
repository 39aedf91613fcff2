-- The establishments of each activity in each postal code.
SELECT postal_code, codigo_act, count(*) AS n
FROM $directory_once
WHERE postal_code IS NOT NULL AND codigo_act IS NOT NULL
GROUP BY ALL
