SELECT estab_id, count(*) FILTER (other_id <> estab_id AND NOT same_owner) AS n_rivals,
       count(*) FILTER (other_id <> estab_id AND same_owner) AS n_same_owner
FROM $neighbour_pairs
WHERE distance_m <= 1000
GROUP BY estab_id
