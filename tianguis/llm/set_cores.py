"""Link counting for oversized groups of near-duplicates, where pairwise comparison is too expensive.

A sample of the group's members defines a *consensus* set C by majority vote. Two sets that lack m and m' of
its shingles and add x and x' others have an intersection of at least |C| - m - m' and a union of at most
|C| + x + x'. At threshold t, all sets with m + t x <= (1 - t) |C| / 2 are therefore linked to each other. They
form the group's *core*, and one comparison per set against the consensus replaces their pairwise comparisons.
The choice of consensus affects only the size of the core.

Rows are group memberships: a ``node`` with its number of ``copies``, as a ``member`` of a ``group`` or as a
visitor, which is compared only with members.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tianguis.operators.joins import join_groups, stage_groups
from tianguis.operators.staging import Staged, with_computed

# Approximate number of members sampled for the consensus, regardless of group size.
CONSENSUS_SAMPLE_SIZE = 15


def find_oversized_groups(memberships: DataFrame, block_weight: int) -> Staged:
    """Return the groups whose total member weight exceeds ``block_weight``, with ``n_rows`` and ``n_members``."""
    group_sizes = memberships.groupBy("group").agg(
        F.count("*").alias("n_rows"),
        F.count_if("member").alias("n_members"),
        F.sum(F.when(F.col("member"), F.col("weight"))).alias("weight"),
    )
    return stage_groups(
        group_sizes.filter(
            (F.col("weight") > block_weight) & (F.col("n_rows") > CONSENSUS_SAMPLE_SIZE)
        ).drop("weight")
    )


def _consensus(sets: DataFrame) -> DataFrame:
    sampled_members = sets.filter(
        F.col("member")
        & (F.pmod(F.xxhash64("node"), "n_members") < CONSENSUS_SAMPLE_SIZE)
    )
    votes = sampled_members.select(
        "group", "n_rows", F.explode("shingles").alias("shingle")
    )
    return (
        votes.groupBy(*votes.columns)
        .agg(F.count("*").alias("n_votes"))
        .withColumn("most_votes", F.max("n_votes").over(Window.partitionBy("group")))
        .filter("2 * n_votes > most_votes")
        .groupBy("group", "n_rows")
        .agg(F.collect_list("shingle").alias("consensus"))
    )


def select_core_memberships(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Select the memberships in each core. ``sets`` needs ``shingles`` and the ``find_oversized_groups`` columns."""
    with_consensus = join_groups(
        sets.drop("n_rows"), stage_groups(_consensus(sets)), ["group"], "node"
    )
    with_overlap = with_computed(
        with_consensus,
        n_common=F.array_size(F.array_intersect("shingles", "consensus")),
    )
    set_size, consensus_size = (
        F.array_size(name).cast("long") for name in ("shingles", "consensus")
    )
    n_missing = consensus_size - F.col("n_common")
    n_extra = set_size - F.col("n_common")
    deviation = threshold.denominator * n_missing + threshold.numerator * n_extra
    in_core = (
        2 * deviation <= (threshold.denominator - threshold.numerator) * consensus_size
    )
    return (
        with_overlap.filter(in_core)
        .select("group", "node", "member", "copies")
        .distinct()
    )


def count_core_links(core: DataFrame) -> DataFrame:
    """Count links within cores as ``node``, ``leader`` and ``n_links``. Visitor pairs are counted in another group."""
    is_member = F.col("member")
    copies = F.col("copies")
    totals = core.groupBy("group").agg(
        F.count("*").alias("n_rows"),
        F.sum(copies).alias("all_copies"),
        F.sum(F.when(is_member, copies)).alias("member_copies"),
        F.min(F.when(is_member, F.col("node"))).alias("leader"),
    )
    n_links = F.when(is_member, F.col("all_copies") - copies).otherwise(
        F.col("member_copies")
    )
    with_leader = join_groups(
        core, stage_groups(totals.filter("leader is not null")), ["group"], "node"
    )
    return with_leader.select("node", "leader", n_links.alias("n_links"))


def get_remaining_memberships(memberships: DataFrame, core: DataFrame) -> DataFrame:
    """Return memberships that generate exactly the pairs not covered by ``count_core_links``.

    Non-core members are still compared with every node in the group. In a second group, core members are
    compared with non-core visitors, but not with each other.
    """
    core_flags = core.select("group", "node", F.lit(True).alias("in_core"))
    flagged = memberships.join(
        core_flags.hint("merge"), ["group", "node"], "left"
    ).fillna(False, ["in_core"])
    non_core_groups = flagged.withColumn("member", F.col("member") & ~F.col("in_core"))
    bipartite_groups = flagged.filter("member = in_core").withColumns(
        {"group": F.xxhash64("group"), "mutual": F.lit(False)}
    )
    return non_core_groups.unionByName(bipartite_groups).select(*memberships.columns)
