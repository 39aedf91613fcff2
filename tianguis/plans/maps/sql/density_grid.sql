WITH cells AS (
    SELECT sector, floor(x / 1000)::INT AS cell_x, floor(y / 1000)::INT AS cell_y, count(*) AS n
    FROM $directory_once JOIN $directory_points USING (estab_id)
    GROUP BY ALL
)
SELECT a.sector, a.cell_x, a.cell_y, a.n AS n_establishments, sum(b.n)::BIGINT AS n_block, a.n = max(b.n) AS is_peak
FROM cells a JOIN cells b ON a.sector = b.sector AND abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
GROUP BY a.sector, a.cell_x, a.cell_y, a.n
