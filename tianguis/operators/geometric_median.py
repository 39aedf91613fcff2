"""The geometric median of each group's points (minimum total distance), within a guaranteed tolerance.

A group is never collected. Its points are averaged on a polar grid of rings and wedges around the
current estimate, giving a bounded number of weighted cells, finest near the estimate. Weiszfeld's
algorithm solves that reduced problem. Averaging can only lower the sum of distances, so a lower
bound for the cells also holds for the points. A group has converged when its true sum is close enough
to that bound; the others are retried on a finer grid around the improved estimate.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.functions.geometry import planar_distance
from tianguis.operators.joins import join_lookup
from tianguis.operators.staging import register_pickle_by_value, stage

TOLERANCE = 1e-3
INITIAL_WEDGES = 64
EPSILON_M = 1e-7

register_pickle_by_value(__name__)


def _weiszfeld(
    group: np.ndarray, cells: np.ndarray, weight: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute every group's median and a lower bound on its cost. Coordinates are complex numbers."""

    def weighted_sum(values: np.ndarray) -> np.ndarray:
        """Return the weighted sum over each cell's group."""
        sums = np.zeros(n_groups, values.dtype)
        np.add.at(sums, group, weight * values)
        return sums[group]

    total_weight = weighted_sum(np.ones(len(cells)))
    mean = estimate = weighted_sum(cells) / total_weight
    # Smoothing the distances lets the iteration pass through, or converge on, a cell itself.
    smoothing = np.maximum(
        TOLERANCE / 20 * weighted_sum(np.abs(cells - mean)) / total_weight,
        EPSILON_M / 10,
    )
    medians = np.zeros(n_groups, complex)
    bounds = np.zeros(n_groups)
    while len(group):
        offset = cells - estimate
        distance = np.hypot(np.abs(offset), smoothing)
        neg_gradient = weighted_sum(offset / distance)
        # The unit vectors, centred to sum to zero and rescaled, are a feasible point of the dual problem.
        bound = (
            weighted_sum(np.abs(offset) ** 2 / distance)
            - (neg_gradient.conj() * (mean - estimate)).real
        ) / (1 + np.abs(neg_gradient) / total_weight)
        medians[group], bounds[group] = estimate, bound
        unconverged = (
            weighted_sum(np.abs(offset))
            > (1 + TOLERANCE / 4) * bound + EPSILON_M / 2 * total_weight
        )
        estimate = estimate + neg_gradient / weighted_sum(1 / distance)
        group, cells, weight, total_weight, mean, smoothing, estimate = (
            values[unconverged]
            for values in (
                group,
                cells,
                weight,
                total_weight,
                mean,
                smoothing,
                estimate,
            )
        )
    return medians, bounds


def _solve_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move each group's centre to the median of its ``cells``, and replace that column with the lower ``bound``."""
    for batch in batches:
        dx, dy, weight = (
            field.to_numpy() for field in batch["cells"].flatten().flatten()
        )
        offsets, bounds = _weiszfeld(
            batch["cells"].value_parent_indices().to_numpy(),
            dx + 1j * dy,
            weight,
            len(batch),
        )
        solved = {name: batch[name] for name in batch.schema.names if name != "cells"}
        solved["centre_x"] = batch["centre_x"].to_numpy() + offsets.real
        solved["centre_y"] = batch["centre_y"].to_numpy() + offsets.imag
        yield pa.record_batch({**solved, "bound": bounds})


def geometric_medians(
    points: DataFrame,
    keys: Sequence[str],
    min_points: int = 1,
    n_wedges: int = INITIAL_WEDGES,
) -> DataFrame:
    """Return ``n``, ``centre_x``, ``centre_y`` and ``total_distance`` for each group of points (``x``, ``y``).

    The total distance is exact for that centre, and at most 0.1% above the optimum.
    """
    keys = list(keys)
    group_cols = [*keys, "centre_x", "centre_y"]
    points = stage(points.select(*keys, "x", "y")).frame
    dx = F.col("x") - F.col("centre_x")
    dy = F.col("y") - F.col("centre_y")
    distance = planar_distance(dx, dy)
    is_converged = F.col("total_distance") <= (1 + TOLERANCE) * F.col(
        "bound"
    ) + EPSILON_M * F.col("n")

    # Clamping prevents floating-point drift in the mean of identical coordinates.
    means = (
        F.least(F.greatest(F.avg(axis), F.min(axis)), F.max(axis)).alias(
            f"centre_{axis}"
        )
        for axis in "xy"
    )
    estimates = (
        points.groupBy(*keys)
        .agg(F.count("*").alias("n"), *means)
        .filter(F.col("n") >= min_points)
    )
    results = []
    while estimates is not None:
        step = 2 * math.pi / n_wedges
        ring = F.floor(F.log(distance + EPSILON_M) / step)
        wedge = F.floor(F.atan2(dy, dx) / step)
        summaries = (
            join_lookup(points, stage(estimates.select(*group_cols)), keys)
            .groupBy(*group_cols, ring, wedge)
            .agg(
                F.struct(F.avg(dx), F.avg(dy), F.count("*").cast("double")).alias(
                    "cell"
                )
            )
            .groupBy(*group_cols)
            .agg(F.sort_array(F.collect_list("cell")).alias("cells"))
        )
        solved = summaries.mapInArrow(
            _solve_medians,
            summaries.select(
                *group_cols, F.lit(0.0).alias("bound")
            ).schema.toNullable(),
        )
        evaluated = stage(
            join_lookup(points, stage(solved), keys)
            .groupBy(*group_cols, "bound")
            .agg(F.count("*").alias("n"), F.sum(distance).alias("total_distance")),
            n_open=F.count_if(~is_converged),
        )
        results.append(evaluated.frame.filter(is_converged))
        estimates = (
            evaluated.frame.filter(~is_converged) if evaluated.facts["n_open"] else None
        )
        n_wedges *= 2
    return reduce(DataFrame.union, results).select(
        *keys, "n", "centre_x", "centre_y", "total_distance"
    )
