"""Encode and decode points as well-known binary (WKB) and well-known text (WKT). Jobs hold a point as two doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_COORDINATE_M = 1e8

# WKB point layout: byte order, geometry type 1, then x and y as IEEE 754 doubles.
_WKB_BYTES = 21
_BIG_ENDIAN_HEADER = bytes.fromhex("0000000001")
_LITTLE_ENDIAN_HEADER = bytes.fromhex("0101000000")
EMPTY_POINT_WKB = _BIG_ENDIAN_HEADER + 2 * bytes.fromhex("7FF8000000000000")

_FRACTION_BITS = 52
_EXPONENT_BIAS = 1023

_WKT_NUMBER = r"([+-]?[0-9]++(?:\.[0-9]++)?(?:E[+-]?[0-9]++)?)"
_WKT_POINT = rf"(?i)\A *+POINT *+\( *+{_WKT_NUMBER} ++{_WKT_NUMBER} *+\) *+\z"


def is_valid_point(x: Column, y: Column) -> Column:
    """Check whether both coordinates are finite and at most ``MAX_COORDINATE_M`` in magnitude."""
    return (F.abs(x) <= MAX_COORDINATE_M) & (F.abs(y) <= MAX_COORDINATE_M)


def planar_distance(dx: Column, dy: Column) -> Column:
    """Return the Euclidean length of the offset (dx, dy)."""
    return F.sqrt(dx * dx + dy * dy)


def point_distance(a: Column | str, b: Column | str) -> Column:
    """Return the Euclidean distance between two structs with ``x`` and ``y`` fields."""
    a, b = (F.col(point) if isinstance(point, str) else point for point in (a, b))
    return planar_distance(a["x"] - b["x"], a["y"] - b["y"])


def min_box_distance(
    a: tuple[Column | str, Column | str], b: tuple[Column | str, Column | str]
) -> Column:
    """Return the minimum distance between two bounding boxes given as (low, high) corners, or 0 if they overlap."""
    a_low, a_high, b_low, b_high = (
        F.col(corner) if isinstance(corner, str) else corner for corner in a + b
    )
    dx, dy = (
        F.greatest(a_low[axis] - b_high[axis], b_low[axis] - a_high[axis], F.lit(0.0))
        for axis in "xy"
    )
    return planar_distance(dx, dy)


def max_box_distance(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Return the maximum distance between a point in one bounding box and a point in the other."""
    a_low, a_high, b_low, b_high = map(F.col, a + b)
    dx, dy = (
        F.greatest(a_high[axis] - b_low[axis], b_high[axis] - a_low[axis])
        for axis in "xy"
    )
    return planar_distance(dx, dy)


def extract_wkb_bits(wkb: Column) -> tuple[Column, Column]:
    """Extract the x and y bit patterns from a WKB point in either byte order; return nulls for any other input."""
    header = F.when(F.length(wkb) == _WKB_BYTES, F.substring(wkb, 1, 5))

    def read_bits(start: int) -> Column:
        reversed_bytes = F.concat(
            *(F.substring(wkb, pos, 1) for pos in reversed(range(start, start + 8)))
        )
        big_endian_bytes = F.when(
            header == F.lit(_LITTLE_ENDIAN_HEADER), reversed_bytes
        ).when(header == F.lit(_BIG_ENDIAN_HEADER), F.substring(wkb, start, 8))
        return F.conv(F.hex(big_endian_bytes), 16, -10).cast("long")

    return read_bits(6), read_bits(14)


def bits_to_double(bits: Column) -> Column:
    """Decode an IEEE 754 bit pattern to its exact double value. NaN patterns decode as infinities."""
    exponent = F.shiftright(bits, _FRACTION_BITS).bitwiseAND(0x7FF)
    leading_one = F.when(exponent > 0, 1 << _FRACTION_BITS).otherwise(0)
    significand = bits.bitwiseAND((1 << _FRACTION_BITS) - 1) + leading_one
    scale = F.pow(
        2.0, F.greatest(exponent, F.lit(1)) - (_EXPONENT_BIAS + _FRACTION_BITS)
    )
    return F.signum(bits) * significand * scale


def _double_to_bytes(value: Column) -> Column:
    abs_value = F.abs(value)
    nearest_power = F.rint(
        F.log2(F.greatest(abs_value, F.lit(2.0 ** (2 - _EXPONENT_BIAS))))
    )
    exponent = nearest_power.cast("long") - (
        abs_value < F.pow(2.0, nearest_power)
    ).cast("long")
    significand = (abs_value / F.pow(2.0, exponent - _FRACTION_BITS)).cast("long")
    # Subtract one from the bias because the significand's leading one carries into the exponent field.
    magnitude = (
        F.shiftleft(exponent + (_EXPONENT_BIAS - 1), _FRACTION_BITS) + significand
    )
    bits = magnitude.bitwiseOR(F.shiftleft((value < 0).cast("long"), 63))
    return F.unhex(F.lpad(F.hex(bits), 16, "0"))


def to_wkb(x: Column, y: Column) -> Column:
    """Encode finite coordinates losslessly as a big-endian WKB point; return null if either is null."""
    return F.concat(F.lit(_BIG_ENDIAN_HEADER), _double_to_bytes(x), _double_to_bytes(y))


def parse_wkt_point(wkt: Column) -> tuple[Column, Column]:
    """Parse a WKT point into (x, y), ignoring case and spacing; return nulls for other geometries or malformed text."""
    x, y = (
        F.regexp_extract(wkt, _WKT_POINT, group).try_cast("double") for group in (1, 2)
    )
    return x, y


def _format_two_decimals(value: Column) -> Column:
    # Scaling only the fractional part is exact, whereas scaling the full value would cause double rounding.
    integer_part = value.cast("long")
    hundredths = integer_part * 100 + F.rint((value - integer_part) * 100).cast("long")
    return (hundredths.cast("decimal(14,0)") * F.expr("0.01BD")).cast("string")


def to_wkt(x: Column, y: Column) -> Column:
    """Format a point as 'POINT (x y)' with centimetre precision; return null if either coordinate is null."""
    return F.concat(
        F.lit("POINT ("),
        _format_two_decimals(x),
        F.lit(" "),
        _format_two_decimals(y),
        F.lit(")"),
    )
