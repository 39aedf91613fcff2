-- The true counts that the estimates of names and owners in reach aim at.
SELECT origin_code AS postal_code, count(DISTINCT nullif(upper(trim(nom_estab, ' ')), '')) AS n_names,
       count(DISTINCT owner) AS n_owners
FROM $codes_in_reach LEFT JOIN $directory_rows USING (postal_code)
GROUP BY origin_code
