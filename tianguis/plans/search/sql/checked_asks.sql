-- The requests of the table "asks", checked.
WITH parsed AS (
    SELECT request_id, codigo_postal, radio, actividad_to_search AS term,
           CASE WHEN regexp_full_match(codigo_postal, ' *[0-9]{1,9} *') THEN codigo_postal::INT END AS postal_code,
           CASE WHEN coalesce(trim(radio, ' '), '') = '' THEN 10
                WHEN regexp_full_match(radio, ' *-?[0-9]+(\.[0-9]+)? *') THEN radio::DOUBLE END AS radius_km,
           coalesce(postal_code IS NOT NULL AND radius_km >= 0 AND term <> '', false) AS valid
    FROM asks
)
SELECT parsed.*,
       CASE WHEN NOT valid THEN 'invalid' WHEN o.origin_lat IS NULL THEN 'unknown_postal_code' ELSE 'ok' END AS status,
       CASE WHEN valid THEN o.origin_lat END AS origin_lat, CASE WHEN valid THEN o.origin_lon END AS origin_lon
FROM parsed LEFT JOIN $code_origins o USING (postal_code)
