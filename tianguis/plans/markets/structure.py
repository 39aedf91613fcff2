"""Market size, specialisation and similarity metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.operators.cooccurrence import co_occurrence
from tianguis.operators.cosine import most_similar
from tianguis.operators.staging import stage
from tianguis.plans.common import (
    activity_mix,
    count_establishments,
    filter_with_activity,
)

GEO_LEVELS = {
    "country": [],
    "state": ["cve_ent"],
    "municipality": ["cve_ent", "cve_mun"],
}
ACTIVITY_LEVELS = {
    "all": [],
    "sector": ["sector"],
    "activity": ["sector", "codigo_act"],
}


def _grouping_level_name(levels: dict[str, list[str]]) -> Column:
    finest_first = list(levels)[::-1]
    n_rolled_up = sum(F.grouping(name) for name in levels[finest_first[0]])
    return F.lit(finest_first)[n_rolled_up]


def build_market_rollup(directory: DataFrame) -> DataFrame:
    """Count establishments and distinct owners for every combination of geography and activity level.

    The nine grouping sets run on counts pre-aggregated by owner at the finest grain, not on raw rows.
    """
    keys = ["cve_ent", "cve_mun", "sector", "codigo_act"]
    grouping_sets = [
        geo_cols + activity_cols
        for geo_cols in GEO_LEVELS.values()
        for activity_cols in ACTIVITY_LEVELS.values()
    ]
    return (
        count_establishments(
            directory, "cve_ent", "cve_mun", "codigo_act", fields.normalized_owner()
        )
        .withColumn("sector", fields.sector_code())
        .groupingSets(grouping_sets, *keys)
        .agg(
            _grouping_level_name(GEO_LEVELS).alias("geo_level"),
            _grouping_level_name(ACTIVITY_LEVELS).alias("activity_level"),
            F.sum("n_establishments").alias("n_establishments"),
            F.count_distinct("owner").alias("n_owners"),
        )
        .select("geo_level", "activity_level", *keys, "n_establishments", "n_owners")
    )


def compute_location_quotients(directory: DataFrame) -> DataFrame:
    """Compute each activity's share of a municipality divided by its national share; 1 is average."""
    n = F.col("n_establishments")
    with_municipality = filter_with_activity(directory).filter(
        F.col("cve_mun").isNotNull()
    )
    local_counts = stage(
        count_establishments(with_municipality, "cve_ent", "cve_mun", "codigo_act"),
        total=F.sum(n),
    )
    national_shares = local_counts.frame.groupBy("codigo_act").agg(
        (F.sum(n) / local_counts.facts["total"]).alias("national_share")
    )
    municipality_window = Window.partitionBy("cve_ent", "cve_mun")
    return local_counts.frame.join(national_shares, "codigo_act").select(
        *local_counts.frame.columns,
        (n / F.sum(n).over(municipality_window) / F.col("national_share")).alias(
            "location_quotient"
        ),
        F.rank().over(municipality_window.orderBy(n.desc())).alias("local_rank"),
    )


def compute_colocation_lift(directory: DataFrame) -> DataFrame:
    """Count the postal codes shared by each pair of activities and compute the pair's ``lift``."""
    postal_activities = stage(
        directory.select(fields.postal_code(), "codigo_act").dropna().distinct()
    ).frame
    n_codes = postal_activities.agg(F.count_distinct("postal_code")).scalar()
    return (
        co_occurrence(postal_activities, "codigo_act", "postal_code")
        .withColumnsRenamed({"a": "activity_a", "b": "activity_b"})
        .withColumn("lift", F.col("n_both") * n_codes / (F.col("n_a") * F.col("n_b")))
    )


def find_similar_areas(directory: DataFrame, k: int = 5) -> DataFrame:
    """For each postal code, return the top ``k`` other codes by cosine similarity of activity mix."""
    profiles = activity_mix(directory).toDF("id", "feature", "weight")
    return (
        most_similar(profiles, k)
        .select("id", "rank", "other_id", "similarity")
        .toDF("postal_code", "similar_rank", "similar_code", "similarity")
    )
