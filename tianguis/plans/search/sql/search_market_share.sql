WITH found AS (SELECT DISTINCT request_id, estab_id, role, owner FROM $standing_hits), sizes AS (
    SELECT request_id, count(*) FILTER (role = 'match') AS matches, count(*) AS total FROM found GROUP BY ALL
), leaders AS (
    SELECT request_id, owner, count(*) AS outlets FROM found WHERE role = 'competitor' AND owner IS NOT NULL
    GROUP BY request_id, owner
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY outlets DESC, owner) = 1
)
SELECT request_id, winner, coalesce(matches, 0) AS n_matches, coalesce(total - matches, 0) AS n_competitors,
       matches / total AS match_share, owner AS top_owner, coalesce(outlets, 0) AS top_owner_outlets
FROM $dominant_activities LEFT JOIN sizes USING (request_id) LEFT JOIN leaders USING (request_id)
WHERE winner IS NOT NULL
