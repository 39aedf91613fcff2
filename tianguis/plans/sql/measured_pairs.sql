-- The rows of "pairs" (lat1, lon1, lat2, lon2) with their distance_km, by Vincenty's iteration.
WITH RECURSIVE reduced AS (
    SELECT DISTINCT lat1, lon1, lat2, lon2, 1 / 298.257223563e0 AS f, radians(lon2 - lon1) AS span,
           atan((1 - f) * tan(radians(lat1))) AS u1, atan((1 - f) * tan(radians(lat2))) AS u2
    FROM pairs
), iterated AS (
    SELECT *, 0 AS step, span AS lam, 0e0 AS km FROM reduced
    UNION ALL
    SELECT lat1, lon1, lat2, lon2, f, span, u1, u2, step + 1,
           span + (1 - c) * f * sin_a * (sigma + c * sin_s * (cos_m + c * cos_s * (2 * cos_m ^ 2 - 1))),
           6378.137 * (1 - f) * (1 + k / 16384 * (4096 + k * (-768 + k * (320 - 175 * k)))) * (sigma - b * sin_s * (
               cos_m + b / 4 * (cos_s * (2 * cos_m ^ 2 - 1)
                                - b / 6 * cos_m * (4 * sin_s ^ 2 - 3) * (4 * cos_m ^ 2 - 3))))
    FROM (
        SELECT *, atan2(sin_s, cos_s) AS sigma,
               coalesce(cos(u1) * cos(u2) * sin(lam) / nullif(sin_s, 0), 0) AS sin_a, 1 - sin_a ^ 2 AS cos2_a,
               coalesce(cos_s - 2 * sin(u1) * sin(u2) / nullif(cos2_a, 0), 0) AS cos_m,
               f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a)) AS c, cos2_a * f * (2 - f) / (1 - f) ^ 2 AS k,
               k / 1024 * (256 + k * (-128 + k * (74 - 47 * k))) AS b
        FROM (
            SELECT *, sqrt((cos(u2) * sin(lam)) ^ 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam)) ^ 2) AS sin_s,
                   sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cos_s
            FROM iterated WHERE step < 5
        )
    )
)
SELECT pairs.*, km AS distance_km FROM pairs JOIN iterated USING (lat1, lon1, lat2, lon2) WHERE step = 5
