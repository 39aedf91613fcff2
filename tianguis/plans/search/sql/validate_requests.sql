WITH asks AS (FROM search_requests)
SELECT request_id, postal_code, radius_km, term, status, origin_lat, origin_lon FROM $checked_asks
