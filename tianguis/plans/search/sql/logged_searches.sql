-- The calls that are searches, with their postal code and upper-cased term.
SELECT *, upper(actividad_to_search) AS term,
       CASE WHEN regexp_full_match(codigo_postal, ' *[0-9]{1,9} *') THEN codigo_postal::INT END AS postal_code
FROM $parse_search_log
WHERE route = 'search'
