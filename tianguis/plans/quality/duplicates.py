"""Fuzzy deduplication of listings with the same activity, near-identical names and nearby locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.operators.components import connected_components
from tianguis.operators.edits import (
    letter_parity,
    one_edit_keys,
    parity_allows_one_edit,
)
from tianguis.operators.joins import join_lookup
from tianguis.operators.points import filter_valid_points
from tianguis.operators.proximity import CellClusters
from tianguis.operators.staging import stage_lookup, stage, with_computed
from tianguis.plans.common import establishments, filter_with_activity

DUPLICATE_RADIUS_M = 50.0
BLOCKING_KEYS = ["codigo_act", "block"]

# Above this block size, joining on deletion keys is cheaper than comparing names pairwise.
LARGE_BLOCK_THRESHOLD = 1024


def _cluster_by_name(directory: DataFrame, radius_m: float) -> CellClusters:
    normalized = with_computed(
        filter_valid_points(filter_with_activity(directory)),
        name=fields.normalized_name(),
    )
    listings = establishments(
        normalized.filter(F.col("name").isNotNull()), "codigo_act", "name", "x", "y"
    )
    return CellClusters(
        listings.withColumnRenamed("estab_id", "id"), ["codigo_act", "name"], radius_m
    )


def _bounded_edit_distance() -> Column:
    """Return the Levenshtein distance between the names (0 or 1), or -1 if it exceeds 1."""
    return F.levenshtein("name", "other_name", 1)


def _match_pairwise(left: DataFrame, right: DataFrame) -> DataFrame:
    """Match cell clusters in small blocks by comparing their names pairwise."""
    passes_parity_filter = parity_allows_one_edit(
        F.col("parity"), F.col("other_parity")
    )
    is_ordered = F.col("a.clump") < F.col("b.clump")
    return left.join(right.hint("merge"), BLOCKING_KEYS).filter(
        passes_parity_filter & is_ordered & (_bounded_edit_distance() >= 0)
    )


def _match_by_deletion_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Match cell clusters in large blocks, such as a market hall, by joining distinct names on deletion keys."""

    def explode_deletion_keys(df: DataFrame, name_col: str) -> DataFrame:
        return (
            df.select(*BLOCKING_KEYS, name_col)
            .distinct()
            .withColumn("key", F.explode(one_edit_keys(F.col(name_col))))
        )

    name_pairs = (
        explode_deletion_keys(left, "name")
        .join(
            explode_deletion_keys(right, "other_name").hint("merge"),
            [*BLOCKING_KEYS, "key"],
        )
        .filter(
            (F.col("name") != F.col("other_name")) & (_bounded_edit_distance() == 1)
        )
        .select(*BLOCKING_KEYS, "name", "other_name")
        .distinct()
    )
    return (
        left.join(stage_lookup(name_pairs), [*BLOCKING_KEYS, "name"])
        .unionByName(left.withColumn("other_name", F.col("name")))
        .join(right, [*BLOCKING_KEYS, "other_name"])
        .filter(F.col("a.clump") < F.col("b.clump"))
    )


def _find_similar_clusters(clusters: CellClusters, crowded_block: int) -> DataFrame:
    """Return candidate pairs (``a``, ``b``) of distinct nearby cell clusters with the same activity and ``n_edits`` <= 1."""
    name = F.col("name")
    left = clusters.as_visitors("codigo_act", name, letter_parity(name).alias("parity"))
    right = clusters.as_residents(
        "codigo_act",
        name.alias("other_name"),
        letter_parity(name).alias("other_parity"),
    )
    output_cols = ["a", "b", _bounded_edit_distance().alias("n_edits")]

    large_blocks = stage(
        right.groupBy(*BLOCKING_KEYS).count().filter(F.col("count") > crowded_block)
    )
    if not large_blocks.n_rows:
        return _match_pairwise(left, right).select(*output_cols)
    small_block_dfs = (
        df.join(large_blocks.broadcast_if_small(), BLOCKING_KEYS, "left_anti")
        for df in (left, right)
    )
    large_block_dfs = (
        df.join(large_blocks.broadcast_if_small(), BLOCKING_KEYS, "left_semi")
        for df in (left, right)
    )
    return (
        _match_pairwise(*small_block_dfs)
        .select(*output_cols)
        .union(_match_by_deletion_keys(*large_block_dfs).select(*output_cols))
    )


def find_duplicate_pairs(
    directory: DataFrame,
    radius_m: float = DUPLICATE_RADIUS_M,
    crowded_block: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return every pair of establishments that are likely duplicates, with the lower id first."""
    clusters = _cluster_by_name(directory, radius_m)
    self_pairs = (
        clusters.as_residents()
        .filter(F.col("b.n") > 1)
        .select(F.col("b").alias("a"), "b", F.lit(0))
    )
    return (
        clusters.point_pairs(
            _find_similar_clusters(clusters, crowded_block).union(self_pairs)
        )
        .filter(
            (F.col("a.clump") != F.col("b.clump")) | (F.col("id_a") < F.col("id_b"))
        )
        .select(
            F.least("id_a", "id_b").alias("estab_id_a"),
            F.greatest("id_a", "id_b").alias("estab_id_b"),
            "n_edits",
            "distance_m",
        )
    )


def resolve_duplicates(
    directory: DataFrame,
    radius_m: float = DUPLICATE_RADIUS_M,
    crowded_block: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Map every establishment to the lowest id transitively linked to it by :func:`find_duplicate_pairs`.

    The pairs are never materialised: each cell cluster of identical listings is a single graph node.
    """
    clusters = _cluster_by_name(directory, radius_m)
    components = connected_components(
        clusters.links(_find_similar_clusters(clusters, crowded_block))
    )
    duplicates = stage(
        join_lookup(
            clusters.members,
            stage(components.withColumnRenamed("node", "clump")),
            ["clump"],
            "left",
        )
        .select(
            F.col("id").alias("estab_id"),
            F.coalesce("component", "clump").alias("place_id"),
        )
        .filter(F.col("estab_id") != F.col("place_id"))
    )
    listing_counts = stage(
        duplicates.frame.groupBy("place_id").agg((F.count("*") + 1).alias("n_listings"))
    )
    canonical_listings = establishments(directory).join(
        duplicates.broadcast_if_small(), "estab_id", "left_anti"
    )
    listings = duplicates.frame.union(canonical_listings.select("estab_id", "estab_id"))
    with_counts = join_lookup(listings, listing_counts, ["place_id"], "left")
    return with_counts.select(
        "estab_id", "place_id", F.coalesce("n_listings", F.lit(1)).alias("n_listings")
    )
