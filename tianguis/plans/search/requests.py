"""Validate raw search requests and find their catchments in the postal catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis.functions.geodesy import unit_vector
from tianguis.functions.text import parse_code, parse_number, is_blank
from tianguis.operators.radius_join import join_places_in_circles
from tianguis.operators.staging import repartition_across_cores, with_computed
from tianguis.plans.common import DEFAULT_RADIUS_KM
from tianguis.sources.catalog import get_centroids, get_origins, cast_catalog_keys
from tianguis.sources.state_files import dataset_names

RAW_INPUT_COLUMNS = ["codigo_postal", "radio", "actividad_to_search"]


def create_single_row_df(spark: SparkSession, **values: Column) -> DataFrame:
    """Create a one-row DataFrame of constants. Plain literals would be constant-folded, leaving joins without keys."""
    return with_computed(spark.range(0, 1, numPartitions=1).select(), **values)


def create_single_request(
    spark: SparkSession, postal_code: str, radius: str, term: str
) -> DataFrame:
    """Create a DataFrame containing a single request with ``request_id`` 0."""
    raw_inputs = {
        name: F.lit(value).cast("string")
        for name, value in zip(RAW_INPUT_COLUMNS, (postal_code, radius, term))
    }
    return create_single_row_df(spark, request_id=F.lit(0).cast("long"), **raw_inputs)


def with_validation_status(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``origin_code``, ``radius_km``, ``term``, ``status`` and, for 'ok' requests, the origin coordinates.

    A request is 'invalid' unless it has a parsable postal code, a non-negative radius (blank defaults to
    10 km) and a term. It is 'unknown_postal_code' if the catalog has no coordinates for the code.
    """
    parsed = requests.withColumns(
        {
            "origin_code": parse_code("codigo_postal"),
            "radius_km": F.when(is_blank("radio"), DEFAULT_RADIUS_KM).otherwise(
                parse_number("radio")
            ),
            "term": F.col("actividad_to_search"),
        }
    )
    is_valid = (
        F.col("origin_code").isNotNull()
        & (F.col("radius_km") >= 0)
        & (F.col("term") != "")
    )
    lookup_status = F.when(
        F.col("origin_lat").isNull(), "unknown_postal_code"
    ).otherwise("ok")
    origins = get_origins(catalog).withColumnRenamed("postal_code", "origin_code")
    return parsed.join(origins, "origin_code", "left").select(
        *parsed.columns,
        F.when(is_valid, lookup_status).otherwise("invalid").alias("status"),
        F.when(is_valid, F.col("origin_lat")).alias("origin_lat"),
        F.when(is_valid, F.col("origin_lon")).alias("origin_lon"),
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Keep the requests whose status is 'ok'."""
    return validated.filter(F.col("status") == "ok")


def catalog_rows(validated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return all catalog rows for each valid request's postal code, including those without a centroid."""
    request_codes = validated.filter(F.col("status") != "invalid").select(
        "request_id", F.col("origin_code").alias("postal_code")
    )
    return request_codes.join(cast_catalog_keys(catalog), "postal_code").select(
        "request_id", "postal_code", "latitud", "longitud", "state"
    )


def find_catchments(circles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each circle (an origin and ``radius_km``) to the catalog rows whose centroid it contains."""
    return join_places_in_circles(
        circles.withColumn("centre", unit_vector("origin_lat", "origin_lon")),
        get_centroids(catalog).withColumn("place", unit_vector()),
    )


def find_request_catchments(validated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catchment of each accepted request, including duplicate catalog rows."""
    circles = filter_accepted(validated).select(
        "request_id", "radius_km", "origin_lat", "origin_lon"
    )
    return find_catchments(
        repartition_across_cores(circles, "request_id"), catalog
    ).select("request_id", "postal_code", "state", "latitud", "longitud", "distance_km")


def get_catchment_states(catchment: DataFrame) -> DataFrame:
    """Return the states in each request's catchment and their dataset names."""
    return (
        catchment.filter(F.col("state").isNotNull())
        .groupBy("request_id", "state")
        .agg(
            F.count("*").alias("n_catalog_rows"),
            F.count_distinct("postal_code").alias("n_postal_codes"),
        )
        .withColumn("datasets", F.array_join(dataset_names(F.col("state")), ","))
    )
