SELECT request_id, state, count(*) AS n_catalog_rows, count(DISTINCT postal_code) AS n_postal_codes,
       CASE WHEN state = 15 THEN '15_1.parquet,15_2.parquet' ELSE printf('%02d.parquet', state) END AS datasets
FROM $request_catchments
WHERE state IS NOT NULL
GROUP BY request_id, state
