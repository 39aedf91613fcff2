"""Rival analysis. Rivals are establishments with the same activity that do not share an owner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.operators.box_tree import POINTS_PER_COUNTING_LEAF, BoxTree
from tianguis.operators.points import filter_valid_points
from tianguis.plans.common import (
    count_establishments,
    establishments,
    filter_with_activity,
)


def _outlets(directory: DataFrame) -> DataFrame:
    valid_df = filter_valid_points(filter_with_activity(directory))
    return establishments(
        valid_df, "codigo_act", fields.normalized_owner(), "x", "y"
    ).withColumnRenamed("estab_id", "id")


def nearest(directory: DataFrame, k: int = 3, radius_m: float = 20_000.0) -> DataFrame:
    """Return the ``k`` nearest rivals of each establishment, ordered by planar distance and then by id."""
    # Owner names never start with a space, so the prefix gives each outlet without an owner a unique key.
    owner_key = F.coalesce("owner", F.concat(F.lit(" "), F.col("id").cast("string")))
    tree = BoxTree(
        _outlets(directory).withColumn("side", owner_key).drop("owner"), ["codigo_act"]
    )
    return (
        tree.nearest(k, radius_m)
        .select("id", "rank", "other_id", "distance_m")
        .toDF("estab_id", "rival_rank", "rival_id", "distance_m")
    )


def count_nearby_competition(
    directory: DataFrame, radius_m: float = 1000.0
) -> DataFrame:
    """Count the rivals, and the outlets with the same owner and activity, within the radius of each establishment.

    Each outlet is counted in two groups: by activity, and by activity and owner. The rival count is
    the difference.
    """
    all_owners = F.lit("")
    exploded = (
        _outlets(directory)
        .withColumn("owner", F.explode(F.array(all_owners, "owner")))
        .dropna(subset=["owner"])
    )
    n_total = F.sum(F.when(F.col("owner") == all_owners, F.col("n_within")))
    n_same_owner = F.sum(
        F.when(F.col("owner") != all_owners, F.col("n_within")).otherwise(0)
    )
    return (
        BoxTree(exploded, ["codigo_act", "owner"], POINTS_PER_COUNTING_LEAF)
        .count_within(radius_m)
        .groupBy(F.col("id").alias("estab_id"))
        .agg(
            (n_total - n_same_owner).alias("n_rivals"),
            n_same_owner.alias("n_same_owner"),
        )
    )


def compute_concentration(directory: DataFrame) -> DataFrame:
    """Compute the largest market share and the Herfindahl-Hirschman index for each activity and state.

    Each establishment without an owner counts as a separate firm. These are aggregated, not listed individually.
    """
    n = F.col("n_establishments")
    has_owner = F.col("owner").isNotNull()
    firm_size = F.when(has_owner, n).otherwise(1).cast("double")
    return (
        count_establishments(
            filter_with_activity(directory),
            "cve_ent",
            "codigo_act",
            fields.normalized_owner(),
        )
        .groupBy("cve_ent", "codigo_act")
        .agg(
            F.sum(n).alias("n_establishments"),
            F.sum(F.when(has_owner, 1).otherwise(n)).alias("n_firms"),
            (F.max(firm_size) / F.sum(n)).alias("top_share"),
            (F.sum(firm_size * n) / F.pow(F.sum(n), 2)).alias("hhi"),
        )
    )
