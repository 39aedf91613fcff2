WITH mix AS (SELECT *, sqrt(sum(n * n) OVER (PARTITION BY postal_code)) AS norm FROM $activity_mix), cosines AS (
    SELECT a.postal_code, b.postal_code AS similar_code, round(sum(a.n * b.n) / (a.norm * b.norm), 9) AS similarity
    FROM mix a JOIN mix b ON a.codigo_act = b.codigo_act AND a.postal_code <> b.postal_code
    GROUP BY a.postal_code, b.postal_code, a.norm, b.norm
)
SELECT postal_code,
       (row_number() OVER (PARTITION BY postal_code ORDER BY similarity DESC, similar_code))::INT AS similar_rank,
       similar_code, similarity
FROM cosines
QUALIFY similar_rank <= 5
