SELECT postal_code, median(latitud) AS lat, median(longitud) AS lon, count(*) AS n_establishments,
       postal_code IN (SELECT postal_code FROM $catalog_rows WHERE postal_code IS NOT NULL) AS is_listed
FROM $directory_once ANTI JOIN $code_origins USING (postal_code)
WHERE has_position AND postal_code IS NOT NULL
GROUP BY postal_code
