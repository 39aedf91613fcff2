WITH mix AS (SELECT *, count(*) OVER (PARTITION BY codigo_act) AS n_codes FROM $activity_mix)
SELECT a.codigo_act AS activity_a, b.codigo_act AS activity_b, count(*) AS n_both, a.n_codes AS n_a, b.n_codes AS n_b,
       count(*) * (SELECT count(DISTINCT postal_code) FROM mix) / (a.n_codes * b.n_codes) AS lift
FROM mix a JOIN mix b ON a.postal_code = b.postal_code AND a.codigo_act < b.codigo_act
GROUP BY a.codigo_act, b.codigo_act, a.n_codes, b.n_codes
