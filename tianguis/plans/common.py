"""Views of the business directory and the postal catalogue shared by several subject areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.functions.geodesy import unit_vector
from tianguis.operators.radius_join import grid_for, join_places_in_circles
from tianguis.operators.staging import repartition_across_cores
from tianguis.sources.catalog import get_centroids, get_origins

DEFAULT_RADIUS_KM = 10.0

# Radius of the circle drawn around a centroid to represent a postal area on a map.
POSTAL_CIRCLE_KM = 1.0


def establishments(directory: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated establishments, with only ``estab_id`` and the given columns.

    Rows that share an ``estab_id`` are duplicates, so ``distinct`` on the selected columns removes
    them, mostly before the shuffle.
    """
    return directory.select("estab_id", *columns).distinct()


def count_establishments(directory: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count distinct establishments per group as ``n_establishments``."""
    deduplicated = establishments(directory, *group_cols)
    return deduplicated.groupBy(*deduplicated.columns[1:]).agg(
        F.count("*").alias("n_establishments")
    )


def filter_with_activity(directory: DataFrame) -> DataFrame:
    """Keep the rows that have an activity code."""
    return directory.filter(F.col("codigo_act").isNotNull())


def activity_mix(directory: DataFrame) -> DataFrame:
    """Return ``n_establishments`` per valid postal code and activity."""
    valid_df = filter_with_activity(directory).filter(fields.postal_code().isNotNull())
    return count_establishments(valid_df, fields.postal_code(), "codigo_act")


def get_postal_centroids(catalog: DataFrame) -> DataFrame:
    """Return the distinct centroids of each valid ``postal_code``, as the ``place`` column of a radius join."""
    centroids = (
        get_centroids(catalog)
        .filter(F.col("postal_code").isNotNull())
        .drop("state")
        .distinct()
    )
    return centroids.select("postal_code", unit_vector().alias("place"))


def find_postal_codes_in_radius(
    catalog: DataFrame, radius_km: float = DEFAULT_RADIUS_KM
) -> DataFrame:
    """Pair each ``origin_code`` with every ``postal_code`` that has a centroid within the radius of it."""
    circles = get_origins(catalog).select(
        F.col("postal_code").alias("origin_code"),
        unit_vector("origin_lat", "origin_lon").alias("centre"),
        F.lit(float(radius_km)).alias("radius_km"),
    )
    pairs = join_places_in_circles(
        repartition_across_cores(circles, "origin_code"),
        get_postal_centroids(catalog),
        [grid_for(radius_km)],
    )
    return pairs.select("origin_code", "postal_code").distinct()
