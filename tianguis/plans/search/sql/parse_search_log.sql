WITH decoded AS (
    SELECT DISTINCT log_id, visitor_id, requested_at,
           try(url_decode(split_part(url_path, '?', 1))) AS path,
           CASE WHEN regexp_full_match(path, '/get_actividades(/[^/]+){3}') THEN string_split(path, '/') END AS pieces
    FROM search_log
)
SELECT log_id, visitor_id, requested_at,
       CASE WHEN pieces IS NOT NULL THEN 'search' WHEN path = '/' THEN 'home' WHEN path = '/dashboard' THEN 'dashboard'
            WHEN path = '/contacto' THEN 'contact' ELSE 'other' END AS route,
       pieces[3] AS codigo_postal, pieces[4] AS radio, pieces[5] AS actividad_to_search
FROM decoded
