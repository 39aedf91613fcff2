-- The establishments that have a usable point, with its coordinates, text and degrees.
WITH encoded AS (
    SELECT DISTINCT estab_id, hex(geometry) AS h FROM establishments WHERE octet_length(geometry) = 21
), bits AS (
    SELECT estab_id, axis,
           ('0x' || CASE WHEN h[:2] = '00' THEN substr(h, start, 16)
                         ELSE array_to_string(list_reverse(regexp_extract_all(substr(h, start, 16), '..')), '') END
           )::UBIGINT AS b
    FROM encoded, (VALUES ('x', 11), ('y', 27)) AS axes(axis, start)
    WHERE h[:10] IN ('0000000001', '0101000000')
), numbers AS (
    SELECT estab_id, axis, ((b >> 52) & 2047)::INT AS e,
           (1 - 2 * (b >> 63)::INT) * ((b & 4503599627370495)::DOUBLE / 4503599627370496 + least(e, 1))
               * pow(2, least(greatest(e, 1), 1500) - 1023) AS value
    FROM bits
), plane AS (
    SELECT estab_id, max(value) FILTER (axis = 'x') AS x, max(value) FILTER (axis = 'y') AS y
    FROM numbers GROUP BY estab_id HAVING max(abs(value)) <= 1e8
), conic AS (
    SELECT *, x - 2500000 AS east, 15843552.088791175e0 - y AS south,
           pow(sqrt(east * east + south * south) / (6378137 * 2.7009932390277025e0), 1 / 0.3994977162593579e0) AS t
    FROM plane
)
SELECT estab_id, x, y, printf('POINT (%.2f %.2f)', x, y) AS wkt,
       degrees(list_reduce([0e0, 0, 0, 0, 0, 0, 0, 0], lambda phi, step: pi() / 2 - 2 * atan(
           t * pow((1 - 0.08181919104281579e0 * sin(phi)) / (1 + 0.08181919104281579e0 * sin(phi)),
                   0.08181919104281579e0 / 2)))) AS geom_lat,
       (degrees(atan2(east, south)) / 0.3994977162593579e0 - 102 + 900) % 360 - 180 AS geom_lon
FROM conic
