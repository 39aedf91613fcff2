WITH bands(per_ocu, lowest, highest) AS (
    VALUES ('0 a 5 personas', 0, 5), ('6 a 10 personas', 6, 10), ('11 a 30 personas', 11, 30),
           ('31 a 50 personas', 31, 50), ('51 a 100 personas', 51, 100), ('101 a 250 personas', 101, 250),
           ('251 y más personas', 251, NULL)
)
SELECT cve_ent, coalesce(bands.per_ocu, 'unknown') AS size_band, count(*) AS n_establishments,
       sum(lowest)::BIGINT AS min_employees, sum(highest)::BIGINT AS max_employees
FROM $directory_once e LEFT JOIN bands ON e.per_ocu = bands.per_ocu
GROUP BY ALL
