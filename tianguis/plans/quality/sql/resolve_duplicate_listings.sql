WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([estab_id_a, estab_id_b]) AS source, unnest([estab_id_b, estab_id_a]) AS target
    FROM $duplicate_listing_pairs
), reached AS (
    SELECT estab_id AS start, estab_id FROM establishments
    UNION
    SELECT start, target FROM reached JOIN links ON source = estab_id WHERE target > start
)
SELECT estab_id, min(start) AS place_id, count(*) OVER (PARTITION BY min(start)) AS n_listings
FROM reached GROUP BY estab_id
