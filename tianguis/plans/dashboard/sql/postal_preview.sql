SELECT postal_code, latitud, longitud, state, d_asenta FROM $catalog_rows ORDER BY ALL NULLS LAST LIMIT 5
