SELECT request_id, postal_code, latitud, longitud, state
FROM $validate_requests JOIN $catalog_rows USING (postal_code)
WHERE status <> 'invalid'
