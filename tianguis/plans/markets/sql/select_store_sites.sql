WITH RECURSIVE reach AS MATERIALIZED (
    FROM $codes_in_reach JOIN (SELECT postal_code, count(*) AS n FROM $directory_once GROUP BY ALL) USING (postal_code)
), chosen AS (
    SELECT 0 AS site_rank, NULL::INT AS site, 0::BIGINT AS n_new, 0::BIGINT AS n_covered, []::INT[] AS covered
    UNION ALL (
        SELECT site_rank + 1, origin_code, sum(n)::BIGINT, n_covered + sum(n)::BIGINT,
               any_value(covered) || list(postal_code)
        FROM chosen, reach
        WHERE site_rank < 10 AND NOT list_contains(covered, postal_code)
        GROUP BY site_rank, origin_code, n_covered
        ORDER BY sum(n) DESC, origin_code
        LIMIT 1
    )
)
SELECT site_rank, site AS postal_code, n_new, n_covered FROM chosen WHERE site_rank > 0
