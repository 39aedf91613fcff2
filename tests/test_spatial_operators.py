"""Compare the spatial operators with brute force on coincident, equidistant and widely spread points."""

import itertools
import math
import random

import numpy as np
import pytest

from tests.brute_force import (
    edit_distance,
    lowest_linked,
    planar_distance_m,
    vincenty_km,
)
from tests.builders import X, Y, frame, make_establishment, collect_sorted_tuples
from tianguis.functions.geodesy import unit_vector
from tianguis.operators.box_tree import BoxTree
from tianguis.operators.geometric_median import geometric_medians
from tianguis.operators.proximity import CellClusters
from tianguis.operators.radius_join import broadcast_radius_join, join_places_in_circles
from tianguis.plans.markets.districts import find_dense_clusters
from tianguis.plans.quality.duplicates import find_duplicate_pairs, resolve_duplicates


def make_skewed_points(seed, n):
    """Generate points where about a third coincide and the rest are on a grid, tightly clustered or scattered."""
    rng = random.Random(seed)
    samplers = [
        lambda: (10.0, 10.0),
        lambda: (10.0, 10.0),
        lambda: (30.0 * rng.randint(-4, 4), 40.0 * rng.randint(-4, 4)),
        lambda: (rng.gauss(900, 0.01), rng.gauss(-900, 0.01)),
        lambda: (rng.uniform(-600, 600), rng.uniform(-600, 600)),
        lambda: (rng.uniform(-1e8, 1e8), rng.uniform(-1e8, 1e8)),
    ]
    return {key: rng.choice(samplers)() for key in rng.sample(range(-n, 10 * n), n)}


def make_points_df(spark, points):
    return spark.createDataFrame(
        [(key, *point) for key, point in points.items()], "id long, x double, y double"
    )


@pytest.mark.parametrize("join", [join_places_in_circles, broadcast_radius_join])
def test_radius_join_matches_vincenty_worldwide(spark, join):
    rng = random.Random(0)
    cluster_centres = [
        (19.4, -99.15),
        (89.9, 0),
        (-89.95, 120),
        (0, 179.99),
        (0, 0),
        (45, 90),
    ]

    def sample_position():
        (lat, lon), stddev = rng.choice(cluster_centres), rng.choice([0.01, 0.1, 3])
        return (
            max(-90.0, min(90.0, rng.gauss(lat, stddev))),
            (rng.gauss(lon, stddev) + 180) % 360 - 180,
        )

    places = [sample_position() for _ in range(300)]
    circles = [
        (
            *rng.choice(places),
            rng.choice([0.0, 0.7, 5.0, 19.0, 300.0, 4000.0, math.inf]),
        )
        for _ in range(80)
    ]
    circles_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(circles)],
        ["circle", "lat", "lon", "radius_km"],
    )
    places_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(places)], ["number", "latitud", "longitud"]
    )
    joined_df = join(
        circles_df.withColumn("centre", unit_vector("lat", "lon")),
        places_df.withColumn("place", unit_vector()),
    )
    assert collect_sorted_tuples(joined_df, "circle", "number") == [
        (i, j)
        for i, (lat, lon, radius) in enumerate(circles)
        for j, place in enumerate(places)
        if vincenty_km(lat, lon, *place) <= radius
    ]


def group_of(key):
    return key % 7 // 6


def side_of(key):
    return "chain" if key % 5 else str(key)


def build_deep_tree(spark, points):
    rows = [(group_of(key), key, *point, side_of(key)) for key, point in points.items()]
    points_df = spark.createDataFrame(
        rows, "kind int, id long, x double, y double, side string"
    )
    return BoxTree(
        points_df, ["kind"], points_per_leaf=4, max_fanout=4, max_boxes_per_party=3
    )


@pytest.mark.parametrize("radius", [0.0, 50.0, 1300.0])
def test_tree_counts_neighbours(spark, as_if_large, radius):
    points = make_skewed_points(1, 500)
    assert collect_sorted_tuples(
        build_deep_tree(spark, points).count_within(radius), "id", "n_within"
    ) == [
        (
            a,
            sum(
                b != a
                and group_of(a) == group_of(b)
                and planar_distance_m(points[a], points[b]) <= radius
                for b in points
            ),
        )
        for a in sorted(points)
    ]


@pytest.mark.parametrize(("k", "limit"), [(1, math.inf), (3, 50.0), (6, math.inf)])
def test_tree_nearest_neighbours_exclude_same_side(spark, as_if_large, k, limit):
    points = make_skewed_points(2, 500)
    expected = []
    for a in sorted(points):
        candidates = (
            b for b in points if group_of(a) == group_of(b) and side_of(a) != side_of(b)
        )
        nearest = sorted(
            (planar_distance_m(points[a], points[b]), b) for b in candidates
        )[:k]
        expected += [
            (a, rank, b, distance_m)
            for rank, (distance_m, b) in enumerate(nearest, 1)
            if distance_m <= limit
        ]
    assert (
        collect_sorted_tuples(
            build_deep_tree(spark, points).nearest(k, limit),
            "id",
            "rank",
            "other_id",
            "distance_m",
        )
        == expected
    )


@pytest.mark.parametrize("small_clump", [1, 100])
def test_cell_clusters_are_linked_iff_any_point_pair_is_within_radius(
    spark, small_clump
):
    rng = random.Random(3)
    points = {
        key: (rng.uniform(-400, 400), rng.uniform(-400, 400)) for key in range(500)
    }
    clusters = CellClusters(make_points_df(spark, points), [], 100.0)
    cluster_by_point = dict(collect_sorted_tuples(clusters.members, "id", "clump"))
    nearby_pairs = (
        pair
        for pair in itertools.permutations(points, 2)
        if planar_distance_m(*map(points.get, pair)) <= 100
    )
    expected = {
        (cluster_by_point[a], cluster_by_point[b])
        for a, b in nearby_pairs
        if cluster_by_point[a] < cluster_by_point[b]
    }
    assert (
        set(collect_sorted_tuples(clusters.links(clusters.neighbours(), small_clump)))
        == expected
    )


def test_dense_clusters_match_brute_force_dbscan(spark):
    rng = random.Random(4)
    points = make_skewed_points(4, 500) | {
        -1000 - step: (5000 + 24.0 * step, rng.uniform(0, 5)) for step in range(150)
    }
    neighbours = {
        a: [b for b in points if planar_distance_m(points[a], points[b]) <= 100]
        for a in points
    }
    core_ids = {a for a in points if len(neighbours[a]) >= 5}
    cluster_by_core = lowest_linked(
        core_ids,
        [(a, b) for a in sorted(core_ids) for b in neighbours[a] if b in core_ids],
    )
    expected = []
    for a in sorted(points):
        cluster_id = min(
            (cluster_by_core[b] for b in neighbours[a] if b in core_ids), default=None
        )
        expected.append(
            (
                a,
                (
                    "core"
                    if a in core_ids
                    else "isolated" if cluster_id is None else "border"
                ),
                cluster_id,
            )
        )
    assert {point_type for _, point_type, _ in expected} == {
        "core",
        "border",
        "isolated",
    }
    assert (
        collect_sorted_tuples(
            find_dense_clusters(make_points_df(spark, points), 100.0, 5)
        )
        == expected
    )


@pytest.mark.parametrize("crowded_block", [3, 90, 10_000])
def test_deduplication_matches_brute_force_in_dense_area(spark, crowded_block):
    rng = random.Random(5)
    establishments = {
        key: (
            "".join(rng.choices("AB🌮", k=rng.randint(4, 7))),
            10.0 * rng.randint(0, 40),
            10.0 * rng.randint(0, 4),
        )
        for key in range(400)
    }
    establishments |= {key: ("PUESTO", 0.0, 0.0) for key in range(1000, 1530)}
    expected_pairs = [
        (a, b)
        for a, b in itertools.combinations(establishments, 2)
        if planar_distance_m(
            *(
                (X + establishments[key][1], Y + establishments[key][2])
                for key in (a, b)
            )
        )
        <= 50
        and (
            establishments[a][0] == establishments[b][0]
            or edit_distance(establishments[a][0], establishments[b][0]) == 1
        )
    ]
    rows = [
        make_establishment(key, name, east=east, north=north)
        for key, (name, east, north) in establishments.items()
    ]
    directory_df = frame(spark, "establishments", rows)
    assert (
        collect_sorted_tuples(
            find_duplicate_pairs(directory_df, crowded_block=crowded_block),
            "estab_id_a",
            "estab_id_b",
        )
        == expected_pairs
    )
    resolved_df = resolve_duplicates(directory_df, crowded_block=crowded_block)
    assert dict(
        collect_sorted_tuples(resolved_df, "estab_id", "place_id")
    ) == lowest_linked(establishments, expected_pairs)


def min_total_distance(points):
    """Return the minimum sum of distances by nested ternary search, which is valid because the sum is convex."""
    xs, ys = np.array(points).T

    def ternary_search(cost, low, high):
        for _ in range(60):
            a, b = (2 * low + high) / 3, (low + 2 * high) / 3
            low, high = (low, b) if cost(a) < cost(b) else (a, high)
        return cost(low)

    return ternary_search(
        lambda x: ternary_search(
            lambda y: np.hypot(xs - x, ys - y).sum(), ys.min(), ys.max()
        ),
        xs.min(),
        xs.max(),
    )


@pytest.mark.parametrize("wedges", [4, 64])
def test_geometric_medians_are_within_tolerance_of_optimum(spark, wedges):
    rng = random.Random(6)
    groups = {
        "one spot": [(X, Y)] * 7,
        "two": [(0.0, 0.0), (1000.0, 1.0)],
        "mean on a poor outlet": [
            (0.0, 0.0),
            (-30.0, 0.0),
            (10.0, 0.0),
            (10.0, 0.0),
            (10.0, 0.0),
        ],
        "nearly balanced piles": [(X, Y)] * 501 + [(X + 9e5, Y)] * 499,
        "wide angle": [(0.0, 0.0), (100.0, 0.0), (-50.1, 86.6)],
        "outlier": [(rng.gauss(0, 50), rng.gauss(0, 50)) for _ in range(400)]
        + [(1e6, 1e6)],
        "two towns": [
            (rng.gauss(rng.choice([0, 0, 4e4]), 2000), rng.gauss(0, 2000))
            for _ in range(2000)
        ],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points] + [
        ("alone", 1.0, 1.0)
    ]
    medians = geometric_medians(
        spark.createDataFrame(rows, ["name", "x", "y"]), ["name"], 2, wedges
    ).collect()
    assert sorted(row.name for row in medians) == sorted(groups)
    for row in medians:
        points = groups[row.name]
        assert row.n == len(points)
        assert row.total_distance == pytest.approx(
            sum(planar_distance_m((row.centre_x, row.centre_y), p) for p in points)
        )
        assert row.total_distance <= 1.001 * min_total_distance(points)
