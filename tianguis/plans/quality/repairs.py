"""Imputation of postal codes and centroids by cross-referencing the directory and the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.functions.geodesy import is_valid_lat_lon, unit_vector
from tianguis.operators.radius_join import grid_for, join_places_in_circles
from tianguis.operators.ranking import exact_median, first_per_group
from tianguis.operators.staging import stage_lookup, stage
from tianguis.plans.common import get_postal_centroids, establishments
from tianguis.sources.catalog import get_listed_codes

INITIAL_SEARCH_RADIUS_KM = 2.0


def _with_catalog_status(directory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``postal_code`` and ``has_origin``, which is null if the catalogue does not list the code."""
    codes = stage_lookup(get_listed_codes(catalog).drop("states"))
    return directory.withColumn("postal_code", fields.postal_code()).join(
        codes, "postal_code", "left"
    )


def find_nearest_postal_codes(
    directory: DataFrame, catalog: DataFrame, max_distance_km: float = 20.0
) -> DataFrame:
    """Find the nearest centroid's postal code for each establishment whose own code is invalid or unlisted.

    A small radius is searched first. Only unmatched rows use the full radius; these are remote, so
    they produce few candidates.
    """
    unlisted = _with_catalog_status(directory, catalog).filter(
        F.col("has_origin").isNull()
    )
    to_repair = stage(
        establishments(unlisted, "cod_postal", "latitud", "longitud")
    ).frame
    centroids = get_postal_centroids(catalog)

    def find_nearest(df: DataFrame, radius_km: float) -> DataFrame:
        circles = df.filter(is_valid_lat_lon()).select(
            "estab_id",
            unit_vector().alias("centre"),
            F.lit(float(radius_km)).alias("radius_km"),
        )
        candidates = join_places_in_circles(circles, centroids, [grid_for(radius_km)])
        return first_per_group(candidates, ["estab_id"], ["distance_km", "postal_code"])

    initial_matches = stage(
        find_nearest(to_repair, min(INITIAL_SEARCH_RADIUS_KM, max_distance_km))
    ).frame
    fallback_matches = find_nearest(
        to_repair.join(initial_matches, "estab_id", "left_anti"), max_distance_km
    )
    repaired = to_repair.join(
        initial_matches.union(fallback_matches), "estab_id", "left"
    )
    return repaired.select("estab_id", "cod_postal", "postal_code", "distance_km")


def estimate_missing_centroids(directory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate each centroid missing from the catalogue as the median coordinates of the code's establishments."""
    missing_centroid = (
        _with_catalog_status(directory.filter(is_valid_lat_lon()), catalog)
        .filter(
            F.col("postal_code").isNotNull() & ~F.coalesce("has_origin", F.lit(False))
        )
        .withColumn("is_listed", F.col("has_origin").isNotNull())
    )
    key_cols = ["postal_code", "is_listed"]
    coord_cols = ["latitud", "longitud"]
    unpivoted = establishments(missing_centroid, *key_cols, *coord_cols).unpivot(
        key_cols, coord_cols, "axis", "degrees"
    )
    medians = exact_median(unpivoted, [*key_cols, "axis"], "degrees")
    lat, lon = (
        F.max(F.when(F.col("axis") == axis, F.col("median"))) for axis in coord_cols
    )
    return (
        medians.groupBy(*key_cols, F.col("n").alias("n_establishments"))
        .agg(lat.alias("lat"), lon.alias("lon"))
        .select("postal_code", "lat", "lon", "n_establishments", "is_listed")
    )
