"""Reports on data quality issues that exclude records from searches, maps and charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.functions.geodesy import is_valid_lat_lon
from tianguis.functions.text import is_blank
from tianguis.operators.points import (
    filter_valid_points,
    with_lat_lon,
    with_distance,
    with_point,
)
from tianguis.operators.staging import stage_lookup
from tianguis.plans.common import POSTAL_CIRCLE_KM, count_establishments, establishments
from tianguis.sources.catalog import get_listed_codes, get_origins, cast_catalog_keys

COORDINATE_TOLERANCE_KM = 0.1
QUANTILES = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}
QUANTILE_RANK_ERROR = 0.0005


def _is_false_or_null(condition: Column) -> Column:
    return ~F.coalesce(condition, F.lit(False))


def audit_directory(directory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count rows, establishments, and establishments with each data quality issue, per state."""
    code = F.col("postal_code")
    states = F.col("states")
    issue_conditions = {
        "n_blank_name": is_blank("nom_estab"),
        "n_bad_activity": _is_false_or_null(F.col("codigo_act").rlike(r"\A[0-9]{6}\z")),
        "n_bad_postal": code.isNull(),
        "n_unlisted_postal": code.isNotNull() & states.isNull(),
        "n_foreign_postal": ~F.array_contains(states, F.col("cve_ent")),
        "n_no_position": _is_false_or_null(is_valid_lat_lon()),
        "n_no_point": F.col("x").isNull(),
        "n_no_year": fields.registration_year().isNull(),
    }
    return (
        with_point(directory)
        .withColumn("postal_code", fields.postal_code())
        .join(stage_lookup(get_listed_codes(catalog)), "postal_code", "left")
        .groupBy(
            "estab_id",
            "cve_ent",
            *(condition.alias(name) for name, condition in issue_conditions.items()),
        )
        .count()
        .groupBy("cve_ent")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_establishments"),
            *(F.count_if(name).alias(name) for name in issue_conditions),
        )
    )


def audit_catalog(directory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count rows, centroids, states and establishments per postal code, and flag codes with scattered centroids."""
    catalog_rows = (
        cast_catalog_keys(catalog)
        .filter(F.col("postal_code").isNotNull())
        .join(get_origins(catalog), "postal_code", "left")
    )
    is_outside_radius = F.col("distance_km") > POSTAL_CIRCLE_KM
    return (
        with_distance(
            catalog_rows, ("origin_lat", "origin_lon"), ("latitud", "longitud")
        )
        .groupBy("postal_code")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(
                F.when(is_valid_lat_lon(), F.struct("latitud", "longitud"))
            ).alias("n_centroids"),
            F.count_distinct("state").alias("n_states"),
            (F.count_if(is_outside_radius) > 0).alias("is_scattered"),
        )
        .join(
            count_establishments(directory, fields.postal_code()), "postal_code", "left"
        )
        .fillna(0, ["n_establishments"])
    )


def find_coordinate_mismatches(directory: DataFrame) -> DataFrame:
    """Return establishments whose stored latitude and longitude do not match their geometry, with the likely cause."""
    lat, lon = F.col("latitud"), F.col("longitud")

    def with_match_flag(
        df: DataFrame, flag_col: str, candidate_lat: Column, candidate_lon: Column
    ) -> DataFrame:
        distances = with_distance(
            df, ("geom_lat", "geom_lon"), (candidate_lat, candidate_lon), flag_col
        )
        return distances.withColumn(
            flag_col, F.col(flag_col) <= COORDINATE_TOLERANCE_KM
        )

    mismatches = with_match_flag(
        with_lat_lon(filter_valid_points(directory)), "as_stored", lat, lon
    ).filter(_is_false_or_null(F.col("as_stored")))
    problem = (
        F.when(lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon), "missing")
        .when(F.col("swapped"), "swapped")
        .when(F.col("lost_sign"), "lost_sign")
        .otherwise("apart")
    )
    flagged = with_match_flag(
        with_match_flag(mismatches, "swapped", lon, lat), "lost_sign", lat, -lon
    )
    return establishments(flagged, problem.alias("problem"), "geom_lat", "geom_lon")


def compute_centroid_offsets(directory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each establishment's distance from its postal code centroid, which searches use as its location."""
    geolocated = establishments(
        directory.filter(is_valid_lat_lon()),
        "cve_ent",
        fields.postal_code(),
        "latitud",
        "longitud",
    )
    with_centroids = geolocated.join(stage_lookup(get_origins(catalog)), "postal_code")
    return with_distance(
        with_centroids, ("origin_lat", "origin_lon"), ("latitud", "longitud")
    ).select(
        "estab_id",
        "cve_ent",
        "postal_code",
        "distance_km",
        (F.col("distance_km") <= POSTAL_CIRCLE_KM).alias("inside_circle"),
    )


def estimate_offset_quantiles(offsets: DataFrame) -> DataFrame:
    """Estimate per-state quantiles of the :func:`compute_centroid_offsets` distances, using mergeable sketches."""
    estimates = F.percentile_approx(
        "distance_km", list(QUANTILES.values()), int(1 / QUANTILE_RANK_ERROR)
    )
    return offsets.groupBy("cve_ent").agg(
        F.count("*").alias("n_establishments"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
    )
