-- The centre of each postal code.
SELECT postal_code, latitud AS origin_lat, longitud AS origin_lon
FROM $catalog_rows
WHERE has_position AND postal_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY latitud, longitud) = 1
