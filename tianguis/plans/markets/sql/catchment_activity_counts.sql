SELECT origin_code AS postal_code, codigo_act, sum(n)::BIGINT AS n_in_reach,
       sum(CASE WHEN mix.postal_code = origin_code THEN n ELSE 0 END)::BIGINT AS n_local
FROM $codes_in_reach JOIN $activity_mix mix USING (postal_code)
GROUP BY origin_code, codigo_act
