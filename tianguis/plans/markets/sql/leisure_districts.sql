WITH RECURSIVE places AS (
    SELECT estab_id, x, y FROM $directory_once JOIN $directory_points USING (estab_id) WHERE sector IN ('71', '72')
), near AS MATERIALIZED (
    SELECT a.estab_id AS source, b.estab_id AS target
    FROM places a JOIN places b ON b.x BETWEEN a.x - 101 AND a.x + 101
    WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 100
), cores AS MATERIALIZED (
    SELECT source AS core FROM near GROUP BY source HAVING count(*) >= 5
), reached AS (
    SELECT core AS start, core FROM cores
    UNION
    SELECT start, target FROM reached JOIN near ON source = core WHERE target > start AND target IN (FROM cores)
)
SELECT source AS estab_id,
       CASE WHEN bool_or(core = source) THEN 'core' WHEN count(core) > 0 THEN 'border' ELSE 'isolated' END AS kind,
       min(district) AS district_id
FROM near LEFT JOIN (SELECT core, min(start) AS district FROM reached GROUP BY core) ON core = target
GROUP BY source
