"""Map layers for each search, as DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions.text import map_values
from tianguis.plans.common import POSTAL_CIRCLE_KM
from tianguis.plans.search.market import COUNT_COLUMNS, MarketSearch, role_counts
from tianguis.plans.search.requests import filter_accepted, find_request_catchments
from tianguis.plans.search.single import SingleSearch

# Marker styles by layer.
MARKER_COLORS = {
    "match": "blue",
    "competitor": "red",
    "postal": "yellow",
    "origin": "green",
}
MARKER_ICONS = {"match": "star", "competitor": "warning-sign", "origin": "info-sign"}


def _build_marker_layer(
    df: DataFrame,
    layer: Column,
    lat_col: str,
    lon_col: str,
    title: Column,
    label: Column,
) -> DataFrame:
    return df.select(
        "request_id",
        layer.alias("layer"),
        F.col(lat_col).alias("lat"),
        F.col(lon_col).alias("lon"),
        title.alias("title"),
        label.alias("label"),
        map_values(layer, MARKER_COLORS).alias("color"),
        map_values(layer, MARKER_ICONS).alias("icon"),
    )


def business_markers(search: MarketSearch | SingleSearch) -> DataFrame:
    """Return a marker per match and competitor, using its stored lat/lon rather than its reprojected geometry."""
    return _build_marker_layer(
        search.hits(),
        F.col("role"),
        "latitud",
        "longitud",
        F.col("nom_estab"),
        F.col("cod_postal"),
    )


def postal_markers(catchment: DataFrame) -> DataFrame:
    """Return a marker at the centroid of each catchment row."""
    caption = F.concat(F.lit("CP "), F.col("postal_code").cast("string"))
    return _build_marker_layer(
        catchment, F.lit("postal"), "latitud", "longitud", caption, caption
    )


def origin_title() -> Column:
    """Return the title of a request's origin marker, using the postal code as entered."""
    return F.concat(F.lit("C.P. "), "codigo_postal")


def origin_markers(validated_requests: DataFrame) -> DataFrame:
    """Return a marker at the origin of each accepted request."""
    null_label = F.lit(None).cast("string")
    return _build_marker_layer(
        filter_accepted(validated_requests),
        F.lit("origin"),
        "origin_lat",
        "origin_lon",
        origin_title(),
        null_label,
    )


def build_markers(search: MarketSearch) -> DataFrame:
    """Build all four marker layers for every request."""
    return (
        business_markers(search)
        .union(postal_markers(search.catchment()))
        .union(origin_markers(search.requests))
    )


def search_circles(validated_requests: DataFrame) -> DataFrame:
    """Return the search radius circle for each accepted request."""
    return filter_accepted(validated_requests).select(
        "request_id",
        F.lit("search").alias("layer"),
        F.col("origin_lat").alias("lat"),
        F.col("origin_lon").alias("lon"),
        (F.col("radius_km") * 1000).alias("radius_m"),
    )


def postal_circles(catchment: DataFrame) -> DataFrame:
    """Return a circle approximating the postal area of each catchment row."""
    return catchment.select(
        "request_id",
        F.lit("postal").alias("layer"),
        F.col("latitud").alias("lat"),
        F.col("longitud").alias("lon"),
        F.lit(POSTAL_CIRCLE_KM * 1000).alias("radius_m"),
    )


def build_circles(validated_requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the search and postal circle layers for every request."""
    return search_circles(validated_requests).union(
        postal_circles(find_request_catchments(validated_requests, catalog))
    )


def build_choropleth(search: MarketSearch) -> DataFrame:
    """Count distinct matches and competitors for every postal area in each catchment."""
    area_keys = ["request_id", "postal_code"]
    min_centroid = F.min(F.struct("latitud", "longitud"))
    return (
        search.catchment()
        .filter(F.col("postal_code").isNotNull())
        .groupBy(*area_keys)
        .agg(
            min_centroid["latitud"].alias("lat"), min_centroid["longitud"].alias("lon")
        )
        .join(
            search.establishments("postal_code", "role")
            .groupBy(*area_keys)
            .agg(*role_counts()),
            area_keys,
            "left",
        )
        .fillna(0, COUNT_COLUMNS)
    )
