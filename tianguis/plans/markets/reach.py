"""Catchment analysis for every postal code in the country.

The directory is always pre-aggregated by postal code before it is joined to the pairs of codes
within the radius, so after one scan the cost scales with the catalogue rather than the directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.functions.sketches import distinct_sketch, estimate_union
from tianguis.functions.text import empty_to_null
from tianguis.operators.components import connected_components
from tianguis.operators.radius_join import grid_for, join_places_in_circles
from tianguis.operators.ranking import top_k_by_count, top_k
from tianguis.operators.staging import stage_lookup, stage
from tianguis.plans.common import (
    DEFAULT_RADIUS_KM,
    POSTAL_CIRCLE_KM,
    activity_mix,
    get_postal_centroids,
    count_establishments,
    find_postal_codes_in_radius,
    filter_with_activity,
)

ADJACENCY_DISTANCE_KM = 2 * POSTAL_CIRCLE_KM


def _sum_within_radius(postal_counts: DataFrame, catchments: DataFrame) -> DataFrame:
    n = F.col("n_establishments")
    n_local = F.when(F.col("postal_code") == F.col("origin_code"), n).otherwise(0)
    return (
        catchments.join(postal_counts, "postal_code")
        .groupBy("origin_code", "codigo_act")
        .agg(F.sum(n).alias("n_in_reach"), F.sum(n_local).alias("n_local"))
        .withColumnRenamed("origin_code", "postal_code")
    )


def activity_counts(
    directory: DataFrame, catalog: DataFrame, radius_km: float = DEFAULT_RADIUS_KM
) -> DataFrame:
    """Count establishments by activity in each postal code's catchment and in the code itself."""
    return _sum_within_radius(
        stage_lookup(activity_mix(directory)),
        find_postal_codes_in_radius(catalog, radius_km),
    )


def find_market_gaps(
    directory: DataFrame,
    catalog: DataFrame,
    k: int = 5,
    radius_km: float = DEFAULT_RADIUS_KM,
) -> DataFrame:
    """Return the ``k`` most under-represented activities in each catchment, relative to the national mix.

    An absent activity's gap depends only on its national share. The candidates for a postal code are
    therefore the activities present, plus enough of the top national ones to include ``k`` absent ones.
    """
    postal_counts = stage(
        count_establishments(
            filter_with_activity(directory), fields.postal_code(), "codigo_act"
        ),
        total=F.sum("n_establishments"),
    )
    national = stage(
        postal_counts.frame.groupBy("codigo_act").agg(
            F.sum("n_establishments").alias("n_national")
        )
    )
    present = stage(
        _sum_within_radius(
            postal_counts.broadcast_if_small(),
            find_postal_codes_in_radius(catalog, radius_km),
        )
    ).frame
    area_totals = stage(
        present.groupBy("postal_code").agg(
            F.sum("n_in_reach").alias("n_area"), F.count("*").alias("n_present")
        ),
        most_present=F.max("n_present"),
    )
    top_activities = top_k_by_count(
        national.frame,
        "codigo_act",
        "n_national",
        (area_totals.facts["most_present"] or 0) + k,
    )
    candidates = (
        area_totals.frame.withColumn(
            "rank", F.explode(F.sequence(F.lit(1), F.col("n_present") + k))
        )
        .join(national.broadcast_if_small(top_activities), "rank")
        .select("postal_code", "codigo_act", F.lit(0).alias("n_in_reach"))
    )

    # The gap times the national total is an integer, so ranking on it avoids rounding errors.
    total = postal_counts.facts["total"] or 1
    n_area, n_actual = (
        F.col(name).cast("decimal(18,0)") for name in ("n_area", "n_actual")
    )
    gaps = (
        present.select(*candidates.columns)
        .union(candidates)
        .groupBy("postal_code", "codigo_act")
        .agg(F.sum("n_in_reach").alias("n_actual"))
        .join(area_totals.broadcast_if_small(), "postal_code")
        .join(national.broadcast_if_small(), "codigo_act")
        .withColumn("excess", n_area * F.col("n_national") - n_actual * total)
        .filter(F.col("excess") > 0)
    )
    return top_k(
        gaps, ["postal_code"], [F.desc("excess"), "codigo_act"], k, "gap_rank"
    ).select(
        "postal_code",
        "gap_rank",
        "codigo_act",
        "n_actual",
        (F.col("n_area").cast("double") * F.col("n_national") / total).alias(
            "n_expected"
        ),
        (F.col("excess").cast("double") / total).alias("gap"),
    )


def estimate_distinct_names_and_owners(
    directory: DataFrame, catalog: DataFrame, radius_km: float = DEFAULT_RADIUS_KM
) -> DataFrame:
    """Estimate the number of distinct names and owners in each postal code's catchment."""
    name = F.upper(empty_to_null(F.trim("nom_estab")))
    sketches = directory.groupBy(fields.postal_code()).agg(
        distinct_sketch(name).alias("names"),
        distinct_sketch(fields.normalized_owner()).alias("owners"),
    )
    return (
        find_postal_codes_in_radius(catalog, radius_km)
        .join(stage_lookup(sketches), "postal_code", "left")
        .groupBy("origin_code")
        .agg(
            estimate_union("names").alias("approx_names"),
            estimate_union("owners").alias("approx_owners"),
        )
        .withColumnRenamed("origin_code", "postal_code")
    )


def store_sites(
    directory: DataFrame,
    catalog: DataFrame,
    n_sites: int = 10,
    radius_km: float = DEFAULT_RADIUS_KM,
) -> DataFrame:
    """Select postal codes by greedy maximum coverage: each adds the most establishments not yet covered.

    Each iteration is one Spark job over the catchment table that returns a single row.
    """
    postal_counts = stage_lookup(count_establishments(directory, fields.postal_code()))
    catchments = stage(
        find_postal_codes_in_radius(catalog, radius_km).join(
            postal_counts, "postal_code"
        )
    )
    sites, selected_codes, n_covered = [], [], 0
    for site_rank in range(1, n_sites + 1):
        covered = catchments.frame.filter(
            F.col("origin_code").isin(selected_codes)
        ).select("postal_code")
        best_site = (
            catchments.frame.join(
                catchments.broadcast_if_small(covered), "postal_code", "left_anti"
            )
            .groupBy("origin_code")
            .agg(F.sum("n_establishments").alias("n_new"))
            .orderBy(F.desc("n_new"), "origin_code")
            .first()
        )
        if best_site is None:
            break
        selected_codes.append(best_site.origin_code)
        n_covered += best_site.n_new
        sites.append((site_rank, best_site.origin_code, best_site.n_new, n_covered))
    return directory.sparkSession.createDataFrame(
        sites, "site_rank int, postal_code int, n_new long, n_covered long"
    )


def cluster_postal_regions(
    directory: DataFrame,
    catalog: DataFrame,
    adjacency_km: float = ADJACENCY_DISTANCE_KM,
) -> DataFrame:
    """Cluster postal codes into regions: connected components of centroids at most ``adjacency_km`` apart."""
    centroids = stage(get_postal_centroids(catalog)).frame
    circles = centroids.toDF("a", "centre").withColumn(
        "radius_km", F.lit(float(adjacency_km))
    )
    edges = join_places_in_circles(
        circles, centroids.toDF("b", "place"), [grid_for(adjacency_km)]
    )
    components = connected_components(edges).select(
        F.col("node").cast("int").alias("postal_code"), "component"
    )
    codes = stage(
        centroids.select("postal_code")
        .distinct()
        .join(components, "postal_code", "left")
        .join(
            count_establishments(directory, fields.postal_code()), "postal_code", "left"
        )
        .withColumn(
            "region_id", F.coalesce(F.col("component").cast("int"), "postal_code")
        )
        .fillna(0, ["n_establishments"])
    ).frame
    region_sizes = codes.groupBy("region_id").agg(
        F.count("*").alias("n_codes"),
        F.sum("n_establishments").alias("n_establishments"),
    )
    return (
        codes.select("postal_code", "region_id")
        .join(region_sizes, "region_id")
        .select("postal_code", *region_sizes.columns)
    )
