-- The catalogue with its keys read as integers.
SELECT *,
       CASE WHEN regexp_full_match(d_codigo, ' *[0-9]{1,9} *') THEN d_codigo::INT END AS postal_code,
       CASE WHEN regexp_full_match(c_estado, ' *[0-9]{1,9} *') THEN c_estado::INT END AS state,
       CASE WHEN regexp_full_match(c_mnpio, ' *[0-9]{1,9} *') THEN c_mnpio::INT END AS municipality,
       coalesce(isfinite(latitud + longitud) AND abs(latitud) <= 90 AND abs(longitud) <= 180, false) AS has_position
FROM postal_catalog
