"""Exact radius counts and k-nearest-neighbour search in the plane, at any point density.

A grid join compares every point with all others nearby, which is quadratic in a city centre and
puts a dense cell in one task. Here the points are sorted along a Z-order curve and packed into
fixed-size **leaves**, and those into a hierarchy of bounding boxes (Kamel and Faloutsos, "On Packing
R-trees", 1993). Each level is a table whose rows have a ``box`` id, the id of its ``parent``, the
point count ``n``, and the ``low`` and ``high`` bounds.

Nearby query points traverse the tree as one **query group** (``party`` in column names), using equi-joins
on the parent and pruning boxes that cannot contain a match. Only the remaining leaves are scanned. In
nearest-neighbour search, a group that is too wide for a dense area retains too many boxes and is split
into single-point queries. So no row holds more than one query group and one leaf, which avoids task skew.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tianguis.functions.geometry import (
    MAX_COORDINATE_M,
    min_box_distance,
    max_box_distance,
    point_distance,
)
from tianguis.operators.joins import join_lookup, salted_join
from tianguis.operators.leaf_counts import count_members_within
from tianguis.operators.ranking import top_k
from tianguis.operators.staging import (
    Staged,
    with_shuffle_partitions,
    repartition_across_cores,
    stage,
    task_count,
    with_computed,
)

POINTS_PER_LEAF = 32
# A circle of fixed radius intersects more small leaves as density grows, so radius counts use large leaves.
POINTS_PER_COUNTING_LEAF = 8192
# Work is partitioned by leaf, so the leaf size is reduced until every task has this many.
LEAVES_PER_TASK = 4
# Bottom-level boxes are small, because everything in a visited box gets compared.
LEAVES_PER_BOX = 4
MAX_FANOUT = 64
MAX_BOXES_PER_QUERY_GROUP = 48
# A node visit costs thousands of comparisons, so the skew threshold is far lower than for an ordinary join key.
VISITS_PER_KEY = 512
# A task sorts a few kilobytes of visits and candidates per point, so the task count scales with the point count.
POINTS_PER_TASK = 1 << 16

# monotonically_increasing_id() holds the row number within the partition in this many low bits.
_ROW_BITS = 33
_MAX_ID = 2**63 - 1

# The lower- and upper-bound columns of a box, a query group, and a single point.
_BOX = ("low", "high")
_PARTY = ("party_low", "party_high")
_POINT = ("point", "point")


def _z_order() -> Column:
    def spread_bits(axis: str) -> Column:
        decimetres = F.floor((F.col(axis) + MAX_COORDINATE_M) * 10)
        # Reading binary digits in base 4 puts a zero bit between every two of them.
        return F.conv(F.bin(decimetres), 4, 10).cast("long")

    return 2 * spread_bits("x") + spread_bits("y")


def _neighbour_limit(distance_m: Column, max_id: Column) -> Column:
    """Build a search bound that sorts like neighbours do: by distance, then by id."""
    return F.struct(distance_m.alias("metres"), max_id.alias("id"))


def _within_limit(distance: Column, min_id_col: str) -> Column:
    limit_m = F.col("limit.metres")
    max_id = F.col("limit.id")
    return (distance <= limit_m) & (
        (F.col(min_id_col) <= max_id) | (distance < limit_m)
    )


def _reaches_box(point: Column) -> Column:
    return min_box_distance((point, point), _BOX) <= F.least(
        "limit.metres", point["limit"]["metres"]
    )


def _start_at_root(query_groups: DataFrame) -> DataFrame:
    return query_groups.withColumn("parent", F.lit(0).cast("long"))


class BoxTree:
    """A spatial index over ``points`` with columns ``id``, ``x``, ``y`` and, for :meth:`nearest`, ``side``.

    Only points with the same ``keys`` can be neighbours, and ids must be unique within each key.
    No column may be null.
    """

    def __init__(
        self,
        points: DataFrame,
        keys: Sequence[str],
        points_per_leaf: int = POINTS_PER_LEAF,
        max_fanout: int = MAX_FANOUT,
        max_boxes_per_party: int = MAX_BOXES_PER_QUERY_GROUP,
    ):
        self._keys = list(keys)
        self._max_fanout = max_fanout
        self._max_boxes_per_party = max_boxes_per_party
        self._fields = [name for name in points.columns if name not in keys]

        staged_points = stage(points)
        self._in_small_tasks = partial(
            with_shuffle_partitions,
            points.sparkSession,
            math.ceil(staged_points.n_rows / POINTS_PER_TASK),
        )
        balanced_leaf_size = math.ceil(
            staged_points.n_rows / (LEAVES_PER_TASK * task_count(points.sparkSession))
        )
        points_per_leaf = min(points_per_leaf, max(balanced_leaf_size, POINTS_PER_LEAF))

        sort_cols = [*keys, "z", "x", "y", "id"]
        row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        packed = (
            staged_points.frame.withColumn("z", _z_order())
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .select(
                *keys,
                F.spark_partition_id().cast("long").alias("slice"),
                F.floor(row_index / points_per_leaf).alias("leaf"),
                F.struct(*self._fields).alias("point"),
            )
            .groupBy(*keys, "slice", "leaf")
            .agg(
                F.count("*").alias("n"),
                *self._bounds(_POINT, _BOX),
                F.collect_list("point").alias("members"),
            )
        )
        with self._in_small_tasks():
            self._packed = stage(
                packed, n_slices=F.max("slice") + 1, longest=F.max("leaf") + 1
            )
        n_partitions = self._packed.facts["n_slices"] or 1
        max_leaves = self._packed.facts["longest"] or 1
        self.points = self._packed.frame.select(*keys, F.inline("members"))

        # Numbering the leaves along the curve lets each parent id be computed by integer division.
        self._leaves = (
            self._packed.frame.withColumn(
                "leaf", F.col("slice") * max_leaves + F.col("leaf")
            )
            .withColumn("parent", F.expr(f"leaf div {LEAVES_PER_BOX}"))
            .drop("slice")
        )
        self._n_boxes = max(math.ceil(n_partitions * max_leaves / LEAVES_PER_BOX), 2)

    def count_within(self, radius_m: float) -> DataFrame:
        """Count the other points within the radius of each point, as ``n_within``.

        Only a query group's bounds traverse the tree, and a box fully inside the circle is counted without
        being scanned. Each point is then shuffled once to each leaf on the boundary and compared in the task.
        With ``POINTS_PER_COUNTING_LEAF``, there are few such leaves even for a point with thousands of neighbours.
        """
        keys, leaves = self._keys, self._with_company()
        single_leaf = leaves.filter(~F.col("has_company"))
        multi_leaf = leaves.filter("has_company")
        contained, boundary = self._inside_and_rim(multi_leaf, radius_m)

        query_groups = multi_leaf.select(
            *keys, F.col("leaf").alias("home"), F.col("members").alias("askers")
        )
        queries_in_range = F.filter(
            "askers", lambda point: min_box_distance((point, point), _BOX) <= radius_m
        )
        visits = join_lookup(query_groups, boundary, [*keys, "home"]).select(
            *keys, "leaf", queries_in_range.alias("askers")
        )
        contained_counts = join_lookup(query_groups, contained, [*keys, "home"]).select(
            *keys, F.explode("askers.id").alias("id"), "n"
        )
        with self._in_small_tasks():
            join_keys = [*keys, "leaf"]
            boundary_pairs = salted_join(
                visits,
                multi_leaf.select(*join_keys, "members"),
                join_keys,
                rows_per_key=VISITS_PER_KEY,
            )
            pairs = boundary_pairs.unionByName(
                single_leaf.select(
                    *join_keys, F.col("members").alias("askers"), "members"
                )
            )
            counts = count_members_within(pairs, keys, radius_m).unionByName(
                contained_counts
            )
            return stage(
                counts.groupBy(*keys, "id").agg((F.sum("n") - 1).alias("n_within"))
            ).frame

    def _with_company(self) -> DataFrame:
        """Return the leaves with a ``has_company`` flag: whether another leaf has the same keys."""
        if not self._keys:
            return self._leaves.withColumn("has_company", F.lit(True))
        multi_leaf_keys = (
            self._leaves.groupBy(*self._keys)
            .agg((F.count("*") > 1).alias("has_company"))
            .filter("has_company")
        )
        return join_lookup(
            self._leaves, stage(multi_leaf_keys), self._keys, "left"
        ).fillna(False, ["has_company"])

    def _inside_and_rim(
        self, leaves: DataFrame, radius_m: float
    ) -> tuple[Staged, Staged]:
        """Return, per ``home`` leaf, the count ``n`` from boxes in range of all its points, and each ``leaf`` to scan."""
        boxes = stage(
            leaves.select(*self._keys, F.col("leaf").alias("box"), "parent", "n", *_BOX)
        )
        group_keys = [*self._keys, "home"]
        is_contained = max_box_distance(_PARTY, _BOX) <= radius_m
        visits = _start_at_root(
            boxes.frame.select(*self._keys, "box", *_BOX).toDF(*group_keys, *_PARTY)
        )
        contained_counts = []
        for level in [*self._levels_over(boxes.frame), boxes]:
            candidates = stage(
                self._meet(repartition_across_cores(visits, "home"), level).filter(
                    min_box_distance(_PARTY, _BOX) <= radius_m
                )
            )
            contained_counts.append(
                candidates.frame.filter(is_contained).select(*group_keys, "n")
            )
            boundary = candidates.frame.filter(~is_contained)
            visits = boundary.select(*group_keys, *_PARTY, F.col("box").alias("parent"))
        totals = (
            reduce(DataFrame.union, contained_counts)
            .groupBy(*group_keys)
            .agg(F.sum("n").alias("n"))
        )
        return stage(totals), candidates.derive(
            boundary.select(*group_keys, F.col("box").alias("leaf"), *_BOX)
        )

    def _levels_over(self, children: DataFrame) -> list[Staged]:
        """Build the bounding-box levels above the given leaves, ordered from the top down."""
        depth = math.ceil(math.log(self._n_boxes, self._max_fanout))
        fanout = math.floor(self._n_boxes ** (1 / depth)) + 1
        levels = []
        for _ in range(depth):
            level = stage(
                children.groupBy(*self._keys, F.col("parent").alias("box"))
                .agg(F.sum("n").alias("n"), *self._bounds(_BOX, _BOX))
                .withColumn("parent", F.expr(f"box div {fanout}"))
            )
            levels.insert(0, level)
            children = level.frame
        return levels

    def nearest(
        self, k: int, max_distance_m: float = math.inf, among: Column | None = None
    ) -> DataFrame:
        """Return the ``k`` nearest points with a different ``side``, as ``rank``, ``other_id`` and ``distance_m``.

        Ties go to the lowest id. ``among`` filters the query points. Each query group carries a
        ``limit``, a distance and an id, within which each of its points has ``k`` neighbours. The k-th
        smallest maximum box distance tightens it at every level. The id in the limit prunes points
        with identical coordinates, which distance alone cannot.
        """
        with self._in_small_tasks():
            candidates = self._candidates(
                k, max_distance_m, F.lit(True) if among is None else among
            )
            return stage(
                top_k(candidates, ["id", *self._keys], ["distance_m", "other_id"], k)
            ).frame

    def _candidates(self, k: int, max_distance_m: float, among: Column) -> DataFrame:
        """Pair each query point with the points within its limit, a superset of its ``k`` nearest."""
        # Whether a box has a point with a different side for any, and for all, of the group's points.
        eligible_for_any = F.expr(
            "least(low.side, party_low.side) != greatest(high.side, party_high.side)"
        )
        eligible_for_all = F.expr(
            "low.side != high.side OR low.side NOT BETWEEN party_low.side AND party_high.side"
        )
        box_in_range = _within_limit(min_box_distance(_PARTY, _BOX), "low.id")
        group_window = self._party().orderBy(F.asc_nulls_last("corner"))
        group_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        visits = _start_at_root(self._parties_with_limits(k, max_distance_m, among))
        for level in self._levels_over(self._leaves):
            tightened = (
                self._meet(visits, level)
                .filter(box_in_range & eligible_for_any)
                .withColumn(
                    "corner",
                    F.when(
                        eligible_for_all,
                        _neighbour_limit(
                            max_box_distance(_PARTY, _BOX), F.col("high.id")
                        ),
                    ),
                )
                .withColumn(
                    "limit",
                    F.least("limit", F.nth_value("corner", k).over(group_window)),
                )
            )
            pruned = with_computed(
                tightened.filter(box_in_range), askers=F.filter("askers", _reaches_box)
            )
            visits = self._enter(pruned.filter(F.size("askers") > 0)).select(
                *visits.columns
            )

        distance = point_distance("point", "other")
        return (
            self._meet(visits, self._packed.derive(self._leaves))
            .filter(box_in_range & eligible_for_any)
            .withColumn("point", F.explode("askers"))
            .withColumn("limit", F.least("limit", "point.limit"))
            .filter(_within_limit(min_box_distance(_POINT, _BOX), "low.id"))
            .withColumn("other", F.explode("members"))
            .filter(
                _within_limit(distance, "other.id")
                & (F.col("other.side") != F.col("point.side"))
            )
            .select(
                *self._keys,
                "point.id",
                F.col("other.id").alias("other_id"),
                distance.alias("distance_m"),
            )
        )

    def _bounds(self, parts: tuple[str, str], names: tuple[str, str]) -> list[Column]:
        """Build aggregates for the per-field lower and upper bounds of a set of points or boxes."""
        return [
            F.struct(
                *(agg_fn(F.col(part)[field]).alias(field) for field in self._fields)
            ).alias(name)
            for agg_fn, part, name in zip((F.min, F.max), parts, names)
        ]

    def _with_first_neighbours(self) -> DataFrame:
        """Add seed neighbours to each leaf: its own points or, if they coincide, the lowest ids at that location."""
        is_coincident = F.expr("n > 1 AND low.x = high.x AND low.y = high.y")
        leaves = self._leaves.withColumn(
            "spot", F.when(is_coincident, F.struct("low.x", "low.y"))
        )
        join_keys = [*self._keys, "spot"]
        seeds = stage(
            leaves.filter(is_coincident)
            .groupBy(*join_keys)
            .agg(F.min_by("members", "leaf").alias("bottom"))
        )
        return join_lookup(leaves, seeds, join_keys, "left").withColumn(
            "first_neighbours", F.coalesce("bottom", "members")
        )

    def _parties_with_limits(
        self, k: int, max_distance_m: float, among: Column
    ) -> DataFrame:
        """Build query groups with initial limits from seed neighbours. A point that gets none forms its own group.

        The seeds are split into ``k`` buckets, and the limit covers the nearest point in each.
        """
        is_eligible = F.col("other.side") != F.col("side")
        distance = point_distance(F.struct("x", "y"), "other")
        bucket_min_distances = [
            F.min(
                F.when(
                    is_eligible & (F.col("place") % k == bucket), distance
                ).otherwise(math.inf)
            )
            for bucket in range(k)
        ]
        max_limit = _neighbour_limit(F.lit(float(max_distance_m)), F.lit(_MAX_ID))
        return (
            repartition_across_cores(self._with_first_neighbours(), "leaf")
            .select(
                *self._keys,
                F.col("leaf").alias("home"),
                "first_neighbours",
                F.inline("members"),
            )
            .filter(among)
            .select("*", F.posexplode("first_neighbours").alias("place", "other"))
            .groupBy(*self._keys, "home", *self._fields)
            .agg(
                _neighbour_limit(
                    F.array_max(F.array(*bucket_min_distances)), F.max("other.id")
                ).alias("found")
            )
            .withColumn(
                "point",
                F.struct(*self._fields, F.least("found", max_limit).alias("limit")),
            )
            .groupBy(
                "home",
                *self._keys,
                F.when(F.col("found.metres") == math.inf, F.col("id")).alias("loner"),
            )
            .agg(
                *self._bounds(_POINT, _PARTY),
                F.max("point.limit").alias("limit"),
                F.collect_list("point").alias("askers"),
            )
        )

    def _party(self) -> WindowSpec:
        """Partition by query group: the ``askers`` from one ``home`` leaf, or a single point whose id is ``loner``."""
        return Window.partitionBy("home", "loner", *self._keys)

    def _enter(self, candidates: DataFrame) -> DataFrame:
        """Descend into each candidate box, splitting groups with too many candidates into single-point queries."""
        split_point = F.col("single")
        is_split = split_point.isNotNull()
        point_bound = F.struct(
            *(split_point[field].alias(field) for field in self._fields)
        )
        return (
            candidates.withColumn("n_met", F.count("*").over(self._party()))
            .withColumn(
                "single",
                F.explode_outer(
                    F.when(F.col("n_met") > self._max_boxes_per_party, F.col("askers"))
                ),
            )
            .withColumns(
                {
                    "parent": F.col("box"),
                    "loner": F.coalesce(split_point["id"], "loner"),
                    "askers": F.when(is_split, F.array(split_point)).otherwise(
                        F.col("askers")
                    ),
                    **{
                        name: F.when(is_split, point_bound).otherwise(F.col(name))
                        for name in _PARTY
                    },
                }
            )
        )

    def _meet(self, visits: DataFrame, children: Staged) -> DataFrame:
        """Join each visit to the children of its box. The join may be skewed, as many groups can visit the same box."""
        join_keys = [*self._keys, "parent"]
        if children.is_small():
            return visits.join(F.broadcast(children.frame), join_keys)
        return salted_join(
            stage(visits).frame, children.frame, join_keys, rows_per_key=VISITS_PER_KEY
        )
