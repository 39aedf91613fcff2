"""DataFrame-level geometry: parse, tag, serialize and reproject points, and compute distances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions.geodesy import geodesic_km, is_valid_lat_lon, unit_vector
from tianguis.functions.geometry import (
    bits_to_double,
    is_valid_point,
    to_wkt,
    extract_wkb_bits,
    parse_wkt_point,
)
from tianguis.functions.lambert import NATIONAL_PROJECTION, NATIONAL_SRID
from tianguis.operators.staging import with_computed


def _with_validated_point(df: DataFrame, x: Column, y: Column) -> DataFrame:
    is_valid = is_valid_point(F.col("x"), F.col("y"))
    return with_computed(df, x=x, y=y).withColumns(
        {axis: F.when(is_valid, F.col(axis)) for axis in "xy"}
    )


def with_point(df: DataFrame, wkb_col: str = "geometry") -> DataFrame:
    """Add ``x`` and ``y`` from a WKB column; both are null unless it holds a valid point."""
    x_bits, y_bits = extract_wkb_bits(F.col(wkb_col))
    bits_df = with_computed(df, x=x_bits, y=y_bits)
    return _with_validated_point(
        bits_df, bits_to_double(F.col("x")), bits_to_double(F.col("y"))
    )


def with_text_point(df: DataFrame, wkt_col: str = "geometry_wkt") -> DataFrame:
    """Add ``x`` and ``y`` from a WKT column; both are null unless it holds a valid point."""
    return _with_validated_point(df, *parse_wkt_point(F.col(wkt_col)))


def filter_valid_points(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``geometry`` is a valid point, and add its ``x`` and ``y``."""
    return with_point(df.filter(F.col("geometry").isNotNull())).filter(
        F.col("x").isNotNull()
    )


def with_srid(df: DataFrame, srid: int = NATIONAL_SRID) -> DataFrame:
    """Set ``srid`` on the rows that have a point, without reprojecting the coordinates."""
    return df.withColumn("srid", F.when(F.col("x").isNotNull(), srid))


def with_wkt(df: DataFrame) -> DataFrame:
    """Add ``wkt``, the WKT representation of ``x`` and ``y``."""
    return df.withColumn("wkt", to_wkt(F.col("x"), F.col("y")))


def with_lat_lon(df: DataFrame) -> DataFrame:
    """Add ``geom_lat`` and ``geom_lon`` by reprojecting ``x`` and ``y`` from the national projection to WGS-84."""
    lat, lon = NATIONAL_PROJECTION.to_degrees(F.col("x"), F.col("y"))
    return with_computed(df, geom_lat=lat, geom_lon=lon)


def with_distance(
    df: DataFrame,
    start: tuple[Column | str, Column | str],
    end: tuple[Column | str, Column | str],
    output_col: str = "distance_km",
) -> DataFrame:
    """Add the geodesic distance in km between two (latitude, longitude) pairs; null unless both are valid."""
    vectors_df = with_computed(df, _start=unit_vector(*start), _end=unit_vector(*end))
    distance = F.when(
        is_valid_lat_lon(*start) & is_valid_lat_lon(*end),
        geodesic_km(F.col("_start"), F.col("_end")),
    )
    return with_computed(vectors_df, **{output_col: distance}).drop("_start", "_end")
