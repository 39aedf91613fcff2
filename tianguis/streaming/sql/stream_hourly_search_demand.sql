SELECT date_trunc('hour', requested_at) AS hour_start, state, count(*) FILTER (NOT late) AS n_searches,
       count(DISTINCT postal_code) FILTER (NOT late) AS n_postal_codes, count(*) FILTER (late) AS n_late
FROM $logged_searches
JOIN (SELECT DISTINCT log_id, received_at > requested_at + INTERVAL 1 HOUR AS late FROM search_log) USING (log_id)
LEFT JOIN (SELECT postal_code, min(state) AS state FROM $catalog_rows GROUP BY ALL) USING (postal_code)
WHERE requested_at IS NOT NULL
GROUP BY ALL
