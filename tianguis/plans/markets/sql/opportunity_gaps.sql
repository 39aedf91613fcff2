WITH present AS $catchment_activity_counts, national AS (
    SELECT codigo_act, count(*) AS n_national, sum(count(*)) OVER () AS total
    FROM $directory_once WHERE codigo_act IS NOT NULL GROUP BY codigo_act
), compared AS (
    SELECT postal_code, codigo_act, total, coalesce(n_in_reach, 0) AS n_actual,
           n_area * n_national / total AS n_expected,
           n_area * n_national - n_actual * total AS excess
    FROM (FROM (SELECT postal_code, sum(n_in_reach) AS n_area FROM present GROUP BY ALL), national)
    LEFT JOIN present USING (postal_code, codigo_act)
)
SELECT postal_code, (row_number() OVER (PARTITION BY postal_code ORDER BY excess DESC, codigo_act))::INT AS gap_rank,
       codigo_act, n_actual, n_expected, excess / total AS gap
FROM compared
WHERE excess > 0
QUALIFY gap_rank <= 5
