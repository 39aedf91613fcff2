"""Map jobs. Each takes a SparkSession and the path to the input tables; ``out`` is the output path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis.functions.lambert import WGS84_SRID
from tianguis.operators import points
from tianguis.operators.staging import unique_output_path
from tianguis.plans.maps import geojson, grids, layers, outlines
from tianguis.plans.maps.responses import Responses, paginate_responses
from tianguis.plans.search.jobs import load_validated_requests, build_market_search
from tianguis.plans.search.single import SingleSearch
from tianguis.sources.exports import create_export
from tianguis.sources.published import publish
from tianguis.sources.tables import Tables


def geometry_to_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the binary geometry of every directory row into coordinates and well-known text (WKT)."""
    status = (
        F.when(F.col("geometry").isNull(), "missing")
        .when(F.col("x").isNull(), "unreadable")
        .otherwise("ok")
    )
    decoded = points.with_wkt(points.with_point(Tables(spark, data_dir).directory))
    return decoded.select("estab_id", status.alias("status"), "x", "y", "wkt")


def parse_wkt_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the WKT geometry of incoming updates and assign its SRID."""
    wkt_updates = Tables(spark, data_dir).updates.filter(
        F.col("geometry_wkt").isNotNull()
    )
    return points.with_srid(points.with_text_point(wkt_updates)).select(
        "update_id", "x", "y", "srid"
    )


def reproject_to_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the directory's points from the national projection to WGS84 latitude and longitude."""
    reprojected = points.with_lat_lon(
        points.filter_valid_points(Tables(spark, data_dir).directory)
    )
    return points.with_srid(reprojected, WGS84_SRID).select(
        "estab_id", "geom_lat", "geom_lon", "srid"
    )


def map_markers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the markers for each search: matches, competitors, postal codes in range and the origin."""
    return publish(
        layers.build_markers(build_market_search(spark, data_dir)),
        out or unique_output_path(spark, "markers"),
    )


def map_circles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the circles for each search: its radius and a 1 km buffer around each centroid in range."""
    tables = Tables(spark, data_dir)
    return publish(
        layers.build_circles(load_validated_requests(tables), tables.catalog),
        out or unique_output_path(spark, "circles"),
    )


def choropleth_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and competitors by search and postal area for a choropleth map."""
    return layers.build_choropleth(build_market_search(spark, data_dir))


def search_responses(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the complete JSON response to every request, and return the responses as rows."""
    responses = Responses(build_market_search(spark, data_dir))
    with create_export(spark, out or unique_output_path(spark, "responses")) as path:
        responses.write(path)
    return responses.nested()


def answer_search(
    spark: SparkSession,
    data_dir: str,
    postal_code: str = "01000",
    radius: str = "10",
    term: str = "cafe",
    directory: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Run a single search from user input, export its JSON response, and return the flattened response.

    Unparseable parameters are reported in ``status`` and never raise an exception.
    """
    tables = Tables(spark, data_dir, directory)
    search = SingleSearch(tables.directory, tables.catalog, postal_code, radius, term)
    response = Responses(search)
    with create_export(spark, out or unique_output_path(spark, "response")) as path:
        response.write(path)
    return (
        response.flat()
        .drop("request_id")
        .select(F.lit(search.status).alias("status"), "*")
    )


def search_response_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each response's marker lists at 100 per page, for results too large for one document."""
    return paginate_responses(build_market_search(spark, data_dir))


def export_match_geojson(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the matches of each search as a GeoJSON FeatureCollection, and return the features."""
    with create_export(spark, out or unique_output_path(spark, "geojson")) as path:
        return geojson.export_matches(build_market_search(spark, data_dir), path)


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate establishments into web map tiles at zoom levels 0 to 12 for marker clustering."""
    return grids.tile_counts(Tables(spark, data_dir).directory)


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of each sector on a 1 km grid and flag its local maxima."""
    return grids.compute_density(Tables(spark, data_dir).directory)


def postal_area_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build non-overlapping polygons around the establishments of each postal code."""
    tables = Tables(spark, data_dir)
    return outlines.build_outlines(tables.directory, tables.catalog)
