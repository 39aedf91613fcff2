"""Postal area outlines derived from establishment locations.

Each area starts as an approximate convex hull of its points. The hull is defined by the maximum extent
in each of sixteen directions, so it is a plain aggregation regardless of the number of points. Where two
hulls overlap, both are clipped to the perpendicular bisector between their centres.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.functions.geometry import planar_distance
from tianguis.functions.lambert import NATIONAL_PROJECTION, project_in_country
from tianguis.operators.joins import join_lookup
from tianguis.operators.points import with_point
from tianguis.operators.proximity import find_pairs_within_radius
from tianguis.operators.ranking import first_per_group
from tianguis.operators.staging import (
    Staged,
    register_pickle_by_value,
    repartition_across_cores,
    stage,
)
from tianguis.plans.common import establishments
from tianguis.sources.catalog import get_centroids, get_listed_codes

SIDES = 16
NORMALS = [
    (math.cos(2 * math.pi * side / SIDES), math.sin(2 * math.pi * side / SIDES))
    for side in range(SIDES)
]
MARGIN_M = 100.0
# Points within NEAR_M of their postal code's densest location are always included. Farther points are outliers
# if their distance exceeds SPREADS times the approximate median distance for that code.
NEAR_M = 5000.0
SPREADS = 3

register_pickle_by_value(__name__)


def _clip_polygon(extents: np.ndarray, neighbours: np.ndarray) -> list[list[float]]:
    """Return the clipped ring, anticlockwise and relative to the centre. Clipping uses complex coordinates."""
    angle = 2 * math.pi / SIDES
    tangent_offsets = (np.roll(extents, -1) - extents * math.cos(angle)) / math.sin(
        angle
    )
    vertices = (extents + 1j * tangent_offsets) * np.exp(1j * angle * np.arange(SIDES))
    for neighbour in sorted((complex(*offset) for offset in neighbours), key=abs):
        overshoot = (vertices * neighbour.conjugate()).real - abs(neighbour) ** 2 / 2
        if (overshoot > 0).any():
            crosses = (overshoot > 0) != np.roll(overshoot > 0, -1)
            fraction = np.divide(
                overshoot,
                overshoot - np.roll(overshoot, -1),
                out=np.zeros(len(vertices)),
                where=crosses,
            )
            intersections = vertices + fraction * (np.roll(vertices, -1) - vertices)
            vertices = np.stack([vertices, intersections], axis=1)[
                np.stack([overshoot <= 0, crosses], axis=1)
            ]
    return [[vertex.real, vertex.imag] for vertex in (*vertices, vertices[0])]


def _clip_polygons(extents: pd.Series, neighbours: pd.Series) -> pd.Series:
    return pd.Series(map(_clip_polygon, extents, neighbours), dtype=object)


def _area_points(directory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Union all establishments, even those missing a postal code or point, with the postal centroids (null ID)."""
    businesses = with_point(establishments(directory, fields.postal_code(), "geometry"))
    x, y = project_in_country(F.col("latitud"), F.col("longitud"))
    centroids = (
        get_centroids(catalog)
        .select("postal_code", x.alias("x"), y.alias("y"))
        .dropna()
        .distinct()
    )
    return businesses.drop("geometry").unionByName(centroids, allowMissingColumns=True)


def _compute_hulls(points: DataFrame) -> DataFrame:
    """Compute each code's centre and ``extents`` from points within ``reach_m`` of its densest location (x, y)."""
    cells = points.groupBy(
        "postal_code",
        *(F.floor(F.col(axis) / NEAR_M).alias(f"cell_{axis}") for axis in "xy"),
    ).agg(
        F.count("*").alias("n"),
        F.count("estab_id").alias("n_businesses"),
        *(F.round(F.avg(axis)).alias(f"spot_{axis}") for axis in "xy"),
    )
    densest_cells = first_per_group(
        cells, ["postal_code"], [F.desc("n"), "n_businesses", "cell_x", "cell_y"]
    )
    densest_cells = stage(densest_cells.select("postal_code", "spot_x", "spot_y"))

    # Round distances up to powers of two so the median needs only a few counters per postal code.
    distance = planar_distance(
        F.col("x") - F.col("spot_x"), F.col("y") - F.col("spot_y")
    )
    median_m = F.pow(2, F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY octave)"))
    cutoffs = (
        join_lookup(points, densest_cells, ["postal_code"])
        .withColumn("octave", F.ceil(F.log2(distance + 1)))
        .groupBy("postal_code", "spot_x", "spot_y")
        .agg(F.greatest(F.lit(NEAR_M), SPREADS * median_m).alias("reach_m"))
    )
    # Postal codes may share a centroid, so jitter each centre by 1 m in a direction derived from its code.
    centre_x = F.round(F.avg("x")) + F.cos("postal_code")
    centre_y = F.round(F.avg("y")) + F.sin("postal_code")
    extents = (
        F.max(F.col("x") * nx + F.col("y") * ny)
        - (centre_x * nx + centre_y * ny)
        + MARGIN_M
        for nx, ny in NORMALS
    )
    return (
        join_lookup(points, stage(cutoffs), ["postal_code"])
        .where(distance <= F.col("reach_m"))
        .groupBy("postal_code", "spot_x", "spot_y", "reach_m")
        .agg(
            F.count("estab_id").alias("n_establishments"),
            centre_x.alias("centre_x"),
            centre_y.alias("centre_y"),
            F.array(*extents).alias("extents"),
        )
        .withColumnsRenamed({"spot_x": "x", "spot_y": "y"})
    )


def _find_overlapping_hulls(hulls: Staged) -> DataFrame:
    """Return each code's offsets to the centres of overlapping hulls. The larger ``reach_m`` sets the search radius."""
    dx, dy = (F.col(f"b.centre_{axis}") - F.col(f"a.centre_{axis}") for axis in "xy")
    gaps = (
        dx * nx
        + dy * ny
        - F.col("a.extents")[side]
        - F.col("b.extents")[(side + SIDES // 2) % SIDES]
        for side, (nx, ny) in enumerate(NORMALS)
    )
    overlaps = (F.col("a.postal_code") != F.col("b.postal_code")) & (
        F.greatest(*gaps) < 0
    )
    candidate_pairs = (
        find_pairs_within_radius(
            repartition_across_cores(
                hulls.frame.where(F.col("reach_m") == reach_m), "postal_code"
            ),
            hulls.frame.where(F.col("reach_m") <= reach_m),
            2 * (reach_m + MARGIN_M) / math.cos(math.pi / SIDES),
        )
        for reach_m in hulls.facts["reaches"] or [NEAR_M]
    )
    symmetric_offsets = F.array(
        *(
            F.struct(
                F.col(f"{alias}.postal_code"),
                F.array(sign * dx, sign * dy).alias("offset"),
            )
            for alias, sign in (("a", 1), ("b", -1))
        )
    )
    offsets = (
        stage(reduce(DataFrame.union, candidate_pairs))
        .frame.where(overlaps)
        .select(F.inline(symmetric_offsets))
    )
    return offsets.groupBy("postal_code").agg(
        F.sort_array(F.collect_set("offset")).alias("neighbours")
    )


def _build_rings(hulls: Staged) -> DataFrame:
    vertices = F.pandas_udf(_clip_polygons, "array<array<double>>")(
        "extents", F.coalesce("neighbours", F.array())
    )
    ring = F.transform(
        "corners",
        lambda xy: F.struct(
            (F.col("centre_x") + xy[0]).alias("x"),
            (F.col("centre_y") + xy[1]).alias("y"),
        ),
    )
    return (
        repartition_across_cores(
            hulls.frame.join(_find_overlapping_hulls(hulls), "postal_code", "left"),
            "centre_x",
        )
        .withColumn("corners", vertices)
        .select("postal_code", "n_establishments", ring.alias("ring"))
    )


def build_projected_outlines(directory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a closed, convex, non-overlapping ``ring`` of (x, y) per postal code with any point, ``listed`` or not.

    Every establishment is counted once: in ``n_establishments`` if it contributed to the ring, in ``n_strays``
    if it is a spatial outlier and presumed miscoded, or in ``n_unplaced`` if it has no point or no parseable
    postal code. Those without a parseable code are grouped under a null code, which has no ring. A code
    without establishments gets a small ring at its centroid.
    """
    points = stage(_area_points(directory, catalog)).frame
    has_location = F.col("postal_code").isNotNull() & F.col("x").isNotNull()
    hulls = stage(
        _compute_hulls(points.where(has_location)), reaches=F.collect_set("reach_m")
    )
    totals = points.groupBy("postal_code").agg(
        F.count(F.when(has_location, F.col("estab_id"))).alias("n_placed"),
        F.count_if(~has_location).alias("n_unplaced"),
    )
    inlier_count = F.coalesce("n_establishments", F.lit(0))
    return (
        totals.join(_build_rings(hulls), "postal_code", "left")
        .join(get_listed_codes(catalog), "postal_code", "left")
        .select(
            "postal_code",
            F.col("states").isNotNull().alias("listed"),
            inlier_count.alias("n_establishments"),
            (F.col("n_placed") - inlier_count).alias("n_strays"),
            "n_unplaced",
            "ring",
        )
    )


def _area_km2(ring: Column) -> Column:
    def add_trapezoid(acc: Column, index: Column) -> Column:
        start, end = ring[index - 1], ring[index]
        return (
            acc
            + (start["x"] - end["x"]) * (start["y"] + end["y"] - 2 * ring[0]["y"]) / 2
        )

    return (
        F.aggregate(F.sequence(F.lit(1), F.size(ring) - 1), F.lit(0.0), add_trapezoid)
        / 1e6
    )


def build_outlines(directory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return :func:`build_projected_outlines` with each ring replaced by its area and a lon/lat WKT polygon."""

    def format_lon_lat(vertex: Column) -> Column:
        lat, lon = NATIONAL_PROJECTION.to_degrees(vertex["x"], vertex["y"])
        return F.format_string("%.8f %.8f", lon, lat)

    wkt = F.concat(
        F.lit("POLYGON (("),
        F.array_join(F.transform("ring", format_lon_lat), ", "),
        F.lit("))"),
    )
    geometry_columns = {"area_km2": _area_km2(F.col("ring")), "wkt": wkt}
    return (
        build_projected_outlines(directory, catalog)
        .withColumns(geometry_columns)
        .drop("ring")
    )
