"""Count, for each point in one array, the points in another array that lie within a radius.

Both arrays are in the same row and of bounded length. Runs of consecutive points in the second are indexed
by bounding box, so only those on a circle's boundary are compared point by point. This is fast if the array
follows a space-filling curve, and correct in any order.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.operators.staging import register_pickle_by_value

POINTS_PER_RUN = 16
FANOUT = 4
POINTS_PER_BATCH = 1 << 17
VISITS_PER_BATCH = 1 << 12

register_pickle_by_value(__name__)


def _runs(sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split lists of these sizes into runs. Return one index column per run, padded with -1, and the runs per list."""
    n_runs = -(-sizes // width)
    padding = n_runs * width - sizes
    indices = np.arange(sizes.sum())
    runs = np.full(n_runs.sum() * width, -1)
    runs[indices + np.repeat(np.cumsum(padding) - padding, sizes)] = indices
    return runs.reshape(-1, width).T.copy(), n_runs


def _gather_runs(
    values: np.ndarray, runs: np.ndarray, fill_value: float = np.nan
) -> np.ndarray:
    return np.where(runs < 0, fill_value, values.take(runs, axis=-1))


def _euclidean_norm(offsets: np.ndarray) -> np.ndarray:
    return np.sqrt(offsets[0] * offsets[0] + offsets[1] * offsets[1])


def _coordinates(point_lists: pa.Array) -> np.ndarray:
    return np.stack(
        [point_lists.flatten().field(axis).to_numpy() for axis in "xy"], dtype=float
    )


def _count_within_radius(
    queries: pa.Array, members: pa.Array, radius_m: float
) -> np.ndarray:
    """Count, for each query point, the members of the same row that are within the radius."""
    runs, sizes = _runs(members.value_lengths().to_numpy(), POINTS_PER_RUN)
    low = high = points = _gather_runs(_coordinates(members), runs)
    n_points, levels = runs >= 0, []
    while sizes.max() > 1:
        runs, sizes = _runs(sizes, FANOUT)
        low = _gather_runs(np.fmin.reduce(low, axis=1), runs)
        high = _gather_runs(np.fmax.reduce(high, axis=1), runs)
        n_points = _gather_runs(n_points.sum(axis=0), runs, 0)
        levels.append((runs, low, high, n_points))

    centres = _coordinates(queries)
    counts = np.zeros(centres.shape[1], np.int64)
    roots = np.repeat(np.arange(len(queries)), queries.value_lengths().to_numpy())
    stack = [(len(levels), np.arange(len(counts)), roots)]
    while stack:
        height, query_index, box_index = stack.pop()
        if len(query_index) > VISITS_PER_BATCH:
            stack.append(
                (height, query_index[VISITS_PER_BATCH:], box_index[VISITS_PER_BATCH:])
            )
            query_index, box_index = (
                query_index[:VISITS_PER_BATCH],
                box_index[:VISITS_PER_BATCH],
            )
        centre = centres.take(query_index, axis=-1)[:, None]
        if not height:
            np.add.at(
                counts,
                query_index,
                (
                    _euclidean_norm(points.take(box_index, axis=-1) - centre)
                    <= radius_m
                ).sum(axis=0),
            )
            continue
        children, low, high, n_points = (
            values.take(box_index, axis=-1) for values in levels[height - 1]
        )
        low_offset = low - centre
        high_offset = centre - high
        is_contained = _euclidean_norm(np.minimum(low_offset, high_offset)) <= radius_m
        on_boundary = (
            _euclidean_norm(np.maximum(low_offset, high_offset).clip(0)) <= radius_m
        ) & ~is_contained
        np.add.at(counts, query_index, (n_points * is_contained).sum(axis=0))
        stack.append(
            (height - 1, query_index[on_boundary.nonzero()[1]], children[on_boundary])
        )
    return counts


def _count_batches(
    keys: list[str], radius_m: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_points = sum(
            batch[name].value_lengths().to_numpy() for name in ("askers", "members")
        )
        starts = np.flatnonzero(
            np.diff(np.cumsum(n_points) // POINTS_PER_BATCH, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            chunk = batch.slice(start, stop - start)
            counts = _count_within_radius(chunk["askers"], chunk["members"], radius_m)
            row_index = np.repeat(
                np.arange(len(chunk)), chunk["askers"].value_lengths().to_numpy()
            )
            columns = [
                *(chunk[key].take(row_index) for key in keys),
                chunk["askers"].flatten().field("id"),
                pa.array(counts),
            ]
            yield pa.record_batch(columns, [*keys, "id", "n"]).filter(
                pa.array(counts > 0)
            )


def count_members_within(
    pairs: DataFrame, keys: Sequence[str], radius_m: float
) -> DataFrame:
    """Return ``keys``, ``id`` and the count ``n`` of ``members`` within the radius of each query point in ``askers``.

    Both are arrays of points (``id``, ``x``, ``y``), and ``members`` must not be empty. Zero counts are omitted.
    """
    schema = pairs.select(
        *keys, F.col("askers")[0]["id"].alias("id"), F.lit(0).cast("long").alias("n")
    ).schema
    return pairs.select(*keys, "askers", "members").mapInArrow(
        partial(_count_batches, list(keys), radius_m), schema
    )
