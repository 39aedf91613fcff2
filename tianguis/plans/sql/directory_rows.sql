-- The directory, repeats included, with what its columns mean.
SELECT *,
       CASE WHEN regexp_full_match(cod_postal, ' *[0-9]{1,9} *') THEN cod_postal::INT END AS postal_code,
       nullif(upper(trim(raz_social, ' ')), '') AS owner,
       left(codigo_act, 2) AS sector,
       CASE WHEN regexp_full_match(fecha_alta, '[0-9]{4}-(0[1-9]|1[0-2])') THEN left(fecha_alta, 4)::INT END AS year,
       coalesce(isfinite(latitud + longitud) AND abs(latitud) <= 90 AND abs(longitud) <= 180, false) AS has_position,
       regexp_replace(translate(upper(nom_estab), 'ÁÉÍÓÚÜÑ', 'AEIOUUN'), '[\x{300}-\x{36F}]', '', 'g') AS folded_name
FROM establishments
