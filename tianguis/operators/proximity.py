"""Fixed-radius neighbour search on planar points, robust to dense clusters."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions.geometry import (
    min_box_distance,
    max_box_distance,
    planar_distance,
    point_distance,
)
from tianguis.operators.box_tree import BoxTree
from tianguis.operators.joins import join_lookup
from tianguis.operators.staging import repartition_across_cores, stage

# Block width, in cluster cells. A cluster padded by the radius on both sides is slightly narrower.
CELLS_PER_BLOCK = 4
# Clusters with at most this many points are compared with other clusters point by point.
SMALL_CLUSTER_SIZE = 32
# Approximate number of points per salted join key when a large cluster is expanded to point pairs.
CANDIDATES_PER_KEY = 512

_BOX_A = ("a.low", "a.high")
_BOX_B = ("b.low", "b.high")


def _cell_id(x: Column, y: Column, cell_size: float) -> Column:
    return F.shiftleft(F.floor(x / cell_size), 32) + F.floor(y / cell_size)


def _cells_around(
    low: Column, high: Column, radius_m: float, cell_size: float
) -> Column:
    """Explode to one row per cell within the radius of a box. The padded box must be narrower than a cell."""
    margin = 1.001 * radius_m
    xs, ys = ((low[axis] - margin, high[axis] + margin) for axis in "xy")
    return F.explode(
        F.array_distinct(F.array(*(_cell_id(x, y, cell_size) for x in xs for y in ys)))
    )


def find_pairs_within_radius(
    left: DataFrame, right: DataFrame, radius_m: float
) -> DataFrame:
    """Return the row pairs whose points (``x``, ``y``) are within the radius, as structs ``a`` and ``b``.

    This is a plain grid join. Use it when one side is known to have few rows per cell.
    """
    cell_size = 2.5 * radius_m
    point = F.struct("x", "y")
    left_cells = left.select(
        F.struct("*").alias("a"),
        _cells_around(point, point, radius_m, cell_size).alias("cell"),
    )
    right_cells = right.select(
        F.struct("*").alias("b"),
        _cell_id(F.col("x"), F.col("y"), cell_size).alias("cell"),
    )
    return (
        left_cells.join(right_cells, "cell")
        .filter(point_distance("a", "b") <= radius_m)
        .select("a", "b")
    )


def _edge_endpoints() -> list[Column]:
    return [F.col("a.clump").alias("a"), F.col("b.clump").alias("b")]


class CellClusters:
    """Points (``id``, ``x``, ``y``) grouped by ``keys`` and by grid cells whose diagonal is under the radius.

    All points in a cluster are within the radius of each other, so a cluster of any size is one row
    of ``summary`` and has a bounded number of neighbouring clusters with the same keys. That row has
    the minimum id as ``clump``, the point count ``n``, and the bounding box corners ``low`` and ``high``.
    """

    def __init__(self, points: DataFrame, keys: Sequence[str], radius_m: float):
        self._radius_m = radius_m
        self._identity = [*keys, "_cell"]
        cell_size = 0.999 * radius_m / math.sqrt(2)
        self._block_side = CELLS_PER_BLOCK * cell_size
        self._points = stage(
            points.withColumn("_cell", _cell_id(F.col("x"), F.col("y"), cell_size))
        ).frame
        self.summary = stage(
            self._points.groupBy(*self._identity).agg(
                F.min("id").alias("clump"),
                F.count("*").alias("n"),
                F.struct(F.min("x").alias("x"), F.min("y").alias("y")).alias("low"),
                F.struct(F.max("x").alias("x"), F.max("y").alias("y")).alias("high"),
            )
        ).frame

    def as_visitors(self, *columns: Column | str) -> DataFrame:
        """Return each cluster as struct ``a``, replicated to every ``block`` that could hold a neighbour."""
        blocks = _cells_around(
            F.col("a.low"), F.col("a.high"), self._radius_m, self._block_side
        )
        clusters = self.summary.select(
            *columns, F.struct("clump", "n", "low", "high").alias("a")
        )
        return clusters.withColumn("block", blocks)

    def as_residents(self, *columns: Column | str) -> DataFrame:
        """Return each cluster as struct ``b``, with the single ``block`` that contains it."""
        block = _cell_id(F.col("low.x"), F.col("low.y"), self._block_side)
        return self.summary.select(
            *columns,
            F.struct("clump", "n", "low", "high").alias("b"),
            block.alias("block"),
        )

    def neighbours(self) -> DataFrame:
        """Return candidate pairs for :meth:`links`: clusters with equal keys that may be within the radius."""
        keys = self._identity[:-1]
        pairs = self.as_visitors(*keys).join(self.as_residents(*keys), [*keys, "block"])
        return pairs.filter(F.col("a.clump") < F.col("b.clump")).select("a", "b")

    @cached_property
    def members(self) -> DataFrame:
        """Every point with its cluster id, ``clump``."""
        multi_point_clusters = stage(
            self.summary.filter(F.col("n") > 1).select(*self._identity, "clump")
        )
        labelled_points = join_lookup(
            self._points, multi_point_clusters, self._identity, "left"
        )
        return labelled_points.select(
            "id", "x", "y", F.coalesce("clump", "id").alias("clump")
        )

    def _members_as(self, suffix: str) -> DataFrame:
        return self.members.toDF(*(f"{name}_{suffix}" for name in self.members.columns))

    def point_pairs(self, candidates: DataFrame) -> DataFrame:
        """Expand pairs of ``summary`` rows (structs ``a``, ``b``) to their point pairs within the radius.

        Adds ``id_a``, ``id_b`` and ``distance_m``. The join key is salted so large clusters do not cause skew.
        """
        nearby_pairs = stage(
            candidates.filter(
                min_box_distance(_BOX_A, _BOX_B) <= self._radius_m
            ).withColumns(
                {
                    "clump_a": F.col("a.clump"),
                    "clump_b": F.col("b.clump"),
                    "n_shares": F.ceil(F.col("b.n") / CANDIDATES_PER_KEY),
                }
            )
        )
        # Hash each point of cluster b to one salt bucket, and replicate each point of cluster a to every bucket.
        left = join_lookup(self._members_as("a"), nearby_pairs, ["clump_a"])
        left = left.withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
        )
        salt_counts = nearby_pairs.derive(
            nearby_pairs.frame.select("clump_b", "n_shares").distinct()
        )
        right = join_lookup(self._members_as("b"), salt_counts, ["clump_b"])
        right = right.withColumn("share", F.pmod(F.xxhash64("id_b"), F.col("n_shares")))
        join_keys = ["clump_b", "share"]
        distance = planar_distance(
            F.col("x_a") - F.col("x_b"), F.col("y_a") - F.col("y_b")
        )
        return (
            repartition_across_cores(left, *join_keys)
            .join(repartition_across_cores(right, *join_keys).hint("merge"), join_keys)
            .select(*candidates.columns, "id_a", "id_b", distance.alias("distance_m"))
            .filter(F.col("distance_m") <= self._radius_m)
        )

    def links(
        self, candidates: DataFrame, small_cluster_size: int = SMALL_CLUSTER_SIZE
    ) -> DataFrame:
        """Return the candidate cluster pairs (``a``, ``b``) with at least one point pair within the radius.

        Bounding boxes resolve most pairs. The rest are compared point by point if either
        cluster is small.
        """
        is_ambiguous = max_box_distance(_BOX_A, _BOX_B) > self._radius_m
        both_large = F.least("a.n", "b.n") > small_cluster_size
        pairs = stage(
            candidates.select("a", "b").filter(
                min_box_distance(_BOX_A, _BOX_B) <= self._radius_m
            ),
            n_small=F.count_if(is_ambiguous & ~both_large),
            n_large=F.count_if(is_ambiguous & both_large),
        )
        edges = pairs.frame.filter(~is_ambiguous).select(*_edge_endpoints())
        if pairs.facts["n_small"]:
            edges = edges.union(
                self.point_pairs(pairs.frame.filter(is_ambiguous & ~both_large)).select(
                    *_edge_endpoints()
                )
            )
        if pairs.facts["n_large"]:
            edges = edges.union(
                self._large_links(pairs.frame.filter(is_ambiguous & both_large))
            )
        return edges

    def _facing_points(self, pairs: DataFrame) -> DataFrame:
        """For each pair, return the points of either cluster within the radius of the other's bounding box.

        ``advance`` is the dot product of the point with the direction towards the other cluster.
        """
        both_directions = F.array(
            F.struct("a.clump", F.col("a").alias("own"), F.col("b").alias("other")),
            F.struct("b.clump", F.col("b").alias("own"), F.col("a").alias("other")),
        )
        dx, dy = (F.col("other.low")[axis] - F.col("own.low")[axis] for axis in "xy")
        return (
            join_lookup(
                self.members,
                stage(pairs.select(*_edge_endpoints(), F.inline(both_directions))),
                ["clump"],
            )
            .withColumn("point", F.struct("x", "y"))
            .filter(
                min_box_distance(("point", "point"), ("other.low", "other.high"))
                <= self._radius_m
            )
            .withColumn("advance", F.col("x") * dx + F.col("y") * dy)
        )

    def _large_links(self, pairs: DataFrame) -> DataFrame:
        """Compare each cluster's point with the highest ``advance``; if too far apart, fall back to exact search."""
        facing_points = self._facing_points(pairs)
        distance = planar_distance(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
        precheck = stage(
            facing_points.groupBy("a", "b", "clump")
            .agg(
                F.max_by("x", "advance").alias("x"), F.max_by("y", "advance").alias("y")
            )
            .groupBy("a", "b")
            .agg(
                (distance <= self._radius_m).alias("touch"),
                F.count("*").alias("n_sides"),
            )
            .filter(F.col("n_sides") == 2),
            n_open=F.count_if(~F.col("touch")),
        )
        edges = precheck.frame.filter("touch").select("a", "b")
        if not precheck.facts["n_open"]:
            return edges
        points = facing_points.join(
            precheck.broadcast_if_small(precheck.frame.filter("NOT touch")),
            ["a", "b"],
            "left_semi",
        )
        tree = BoxTree(
            points.select("a", "b", "id", "x", "y", F.col("clump").alias("side")),
            ["a", "b"],
        )
        return edges.union(
            tree.nearest(1, self._radius_m, among=F.col("side") == F.col("a")).select(
                "a", "b"
            )
        )
