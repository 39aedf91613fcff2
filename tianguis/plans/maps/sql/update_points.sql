-- The updates whose text geometry is a usable point.
SELECT DISTINCT update_id, try_cast(numbers.x AS DOUBLE) AS x, try_cast(numbers.y AS DOUBLE) AS y
FROM (
    SELECT update_id, regexp_extract(
        geometry_wkt,
        '(?i)\A *point *\( *([+-]?\d+(?:\.\d+)?(?:e[+-]?\d+)?) +([+-]?\d+(?:\.\d+)?(?:e[+-]?\d+)?) *\) *\z',
        ['x', 'y']) AS numbers
    FROM directory_updates
)
WHERE abs(x) <= 1e8 AND abs(y) <= 1e8
