WITH records AS (
    SELECT f[1]::BIGINT AS estab_id, f[2] AS clee, f[3] AS nom_estab, f[4] AS raz_social, f[5] AS codigo_act,
           f[6] AS nombre_act, f[7] AS per_ocu, f[8] AS cod_postal, f[9]::INT AS cve_ent,
           CASE WHEN regexp_full_match(f[10], ' *[0-9]{1,9} *') THEN f[10]::INT END AS cve_mun, f[11] AS correoelec,
           CASE WHEN regexp_full_match(f[12], ' *-?[0-9]+(\.[0-9]+)? *') THEN f[12]::DOUBLE END AS latitud,
           CASE WHEN regexp_full_match(f[13], ' *-?[0-9]+(\.[0-9]+)? *') THEN f[13]::DOUBLE END AS longitud,
           f[14] AS fecha_alta
    FROM $sorted_lines WHERE outcome = 'loaded'
), conic AS (
    SELECT estab_id, radians(latitud) AS phi, 0.08181919104281579e0 AS e, 0.3994977162593579e0 AS n,
           n * radians(longitud + 102) AS theta,
           6378137 * 2.7009932390277025e0
               * pow(tan(pi() / 4 - phi / 2) / pow((1 - e * sin(phi)) / (1 + e * sin(phi)), e / 2), n) AS rho
    FROM records WHERE latitud BETWEEN 12 AND 33 AND longitud BETWEEN -123 AND -84
)
SELECT records.*, 2500000 + rho * sin(theta) AS x, 15843552.088791175e0 - rho * cos(theta) AS y
FROM records LEFT JOIN conic USING (estab_id)
