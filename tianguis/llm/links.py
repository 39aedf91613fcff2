"""Shared helpers for similarity joins: split large groups into tiles, and count links without materializing pairs.

Rows with identical content form one equivalence *class*, represented by its lowest id as a single ``node``.
Each task emits a node's link count and one representative (``leader``) that it is connected to, so the output
scales with the number of nodes rather than the number of pairs.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.operators.components import connected_components
from tianguis.operators.joins import join_groups, stage_groups

TILE_KEY = ["group", "low", "high"]
LINK_COUNTS_SCHEMA = "node long, leader long, n_links long"


def _tile_key(other: Column) -> Column:
    return F.struct(
        "group",
        F.least("block", other).alias("low"),
        F.greatest("block", other).alias("high"),
    )


def assign_tiles(memberships: DataFrame, block_weight: int) -> DataFrame:
    """Add a ``block`` and its ``tiles`` to rows of ``group``, ``node``, ``weight``, ``member`` and ``mutual``.

    A small group forms one block and one tile. A larger one is split into blocks of about ``block_weight``,
    and each tile is a pair of blocks. Non-members are only compared with members, and members are compared
    with each other only in a ``mutual`` group. Groups with nothing to compare are dropped.
    """
    is_member = F.col("member")
    is_mutual = F.col("mutual")

    def count_blocks(condition: Column) -> Column:
        weight = F.sum(F.when(condition, F.col("weight")).otherwise(0))
        return F.least(F.ceil(weight / block_weight), F.count_if(condition))

    group_stats = memberships.groupBy("group").agg(
        F.count("*").alias("n_rows"),
        (F.sum("weight") <= block_weight).alias("light"),
        count_blocks(is_member).alias("member_blocks"),
        count_blocks(~is_member).alias("other_blocks"),
        F.bool_or(is_mutual | ~is_member).alias("has_partners"),
    )
    groups_with_pairs = stage_groups(
        group_stats.filter("n_rows > 1 and member_blocks > 0 and has_partners")
    )
    with_stats = join_groups(memberships, groups_with_pairs, ["group"], "node")

    member_blocks = F.col("member_blocks")
    other_blocks = F.col("other_blocks")
    row_hash = F.xxhash64("node", "group")
    block = (
        F.when(F.col("light"), 0)
        .when(is_member, F.pmod(row_hash, member_blocks))
        .otherwise(member_blocks + F.pmod(row_hash, other_blocks))
    )
    is_large_group_member = is_member & ~F.col("light")
    start = F.when(is_large_group_member & ~is_mutual, member_blocks).otherwise(0)
    stop = F.when(is_large_group_member, member_blocks + other_blocks).otherwise(
        member_blocks
    )
    paired_blocks = F.sequence(start, stop - 1)
    return with_stats.withColumn("block", block).select(
        *memberships.columns,
        "block",
        F.transform(paired_blocks, _tile_key).alias("tiles"),
    )


class LinkAccumulator:
    """Accumulates the links among the nodes of one task. ``class_sizes`` is the row count of each node's class."""

    def __init__(self, nodes: np.ndarray, class_sizes: np.ndarray):
        self._nodes, self._copies = nodes, class_sizes
        self._leader = np.arange(len(nodes))
        self._n_links = np.zeros(len(nodes), np.int64)

    def link(self, source: int, targets: np.ndarray) -> None:
        """Record links from ``source`` to ``targets``, given as node indices. Each link must be recorded only once."""
        if not len(targets):
            return
        self._n_links[source] += self._copies[targets].sum()
        self._n_links[targets] += self._copies[source]
        leaders = self._leader[targets]
        if (leaders != self._leader[source]).any():
            merge_mask = np.zeros(len(self._leader), bool)
            merge_mask[leaders] = True
            self._leader[merge_mask[self._leader]] = self._leader[source]

    def columns(self) -> dict[str, np.ndarray]:
        """Return each linked node with its link count and the lowest node in its component as ``leader``."""
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._leader, self._nodes)
        is_linked = self._n_links > 0
        return {
            "node": self._nodes[is_linked],
            "leader": min_nodes[self._leader][is_linked],
            "n_links": self._n_links[is_linked],
        }


def find_components(leaders: DataFrame) -> DataFrame:
    """Return each linked ``node`` with the lowest node in its connected component as ``component``."""
    return connected_components(
        leaders.select(F.col("node").alias("a"), F.col("leader").alias("b"))
    )


def label_classes(
    classes: DataFrame, components: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to classes (``node``, ``n_rows``). Exact duplicates count as links."""
    link_totals = link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return (
        classes.join(components.hint("merge"), "node", "left")
        .join(link_totals.hint("merge"), "node", "left")
        .select(
            *classes.columns,
            F.coalesce("component", "node").alias("component_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1).alias("n_links"),
        )
    )
