SELECT year, count(*) AS n_establishments FROM $directory_once GROUP BY year
