SELECT estab_id, (row_number() OVER (PARTITION BY estab_id ORDER BY distance_m, other_id))::INT AS rival_rank,
       other_id AS rival_id, distance_m
FROM $neighbour_pairs
WHERE other_id <> estab_id AND NOT same_owner
QUALIFY rival_rank <= 3
