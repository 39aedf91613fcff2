WITH RECURSIVE places AS (
    SELECT DISTINCT postal_code, latitud, longitud FROM $catalog_rows WHERE has_position AND postal_code IS NOT NULL
), pairs AS (
    SELECT a.postal_code AS source, b.postal_code AS target,
           a.latitud AS lat1, a.longitud AS lon1, b.latitud AS lat2, b.longitud AS lon2
    FROM places a JOIN places b ON b.latitud BETWEEN a.latitud - 0.02 AND a.latitud + 0.02
    WHERE $sphere_km <= 2.1
), touching AS MATERIALIZED (
    SELECT DISTINCT source, target FROM $measured_pairs WHERE distance_km <= 2
), reached AS (
    SELECT postal_code AS start, postal_code FROM places
    UNION
    SELECT start, target FROM reached JOIN touching ON source = postal_code WHERE target > start
)
SELECT postal_code, region_id, count(*) OVER region AS n_codes,
       (sum(coalesce(n, 0)) OVER region)::BIGINT AS n_establishments
FROM (SELECT postal_code, min(start) AS region_id FROM reached GROUP BY ALL)
LEFT JOIN (SELECT postal_code, count(*) AS n FROM $directory_once GROUP BY ALL) USING (postal_code)
WINDOW region AS (PARTITION BY region_id)
