"""Connected components by iterative graph contraction.

In each pass, every task merges the nodes connected by its own partition of the edges, and each node
takes the lowest-hash leader that any task found for it. The hash changes every pass, so the graph
shrinks by a constant factor per pass whatever its shape: a long chain needs a logarithmic number of
passes, and the edges of a high-degree node stay distributed across tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.operators.joins import join_lookup, salted_join
from tianguis.operators.staging import (
    register_pickle_by_value,
    stage,
    task_count,
    materialize,
)

# Edges are distributed across the cores, subject to these bounds on partition size.
MIN_EDGES_PER_TASK = 50_000
MAX_EDGES_PER_TASK = 1_000_000

register_pickle_by_value(__name__)


def find_component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Run union-find over ``range(n_nodes)``: link each root to a lower one, then compress the paths."""
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-hash node reachable through that partition's edges."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes, first_index, endpoints = np.unique(
        np.r_[edges["a"], edges["b"]], return_index=True, return_inverse=True
    )
    hashes = np.r_[edges["draw_a"], edges["draw_b"]][first_index]
    hash_order = np.argsort(hashes, kind="stable")
    rank = np.argsort(hash_order)
    a, b = rank[endpoints].reshape(2, -1)
    leader = hash_order[find_component_roots(a, b, len(nodes))[rank]]
    yield pa.record_batch(
        {"node": nodes, "draw": hashes[leader], "leader": nodes[leader]}
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in the column with its leader, if it has one."""
    joined = salted_join(df, leaders.toDF(column, "_next"), [column], "left")
    return joined.withColumn(column, F.coalesce("_next", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the lowest node id reachable from it, as ``component``."""

    def normalize_edges(df: DataFrame) -> DataFrame:
        endpoints = F.least("a", "b").cast("long").alias("a"), F.greatest(
            "a", "b"
        ).cast("long").alias("b")
        return materialize(
            df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
        )

    leaders_by_pass = []
    edges = normalize_edges(edges)
    while n_edges := edges.count():
        parallelism = min(
            task_count(edges.sparkSession), math.ceil(n_edges / MIN_EDGES_PER_TASK)
        )
        n_tasks = max(math.ceil(n_edges / edges_per_task), parallelism)
        hash_cols = {
            f"draw_{endpoint}": F.xxhash64(endpoint, F.lit(len(leaders_by_pass)))
            for endpoint in "ab"
        }
        partitioned = (
            edges.repartition(n_tasks, "a", "b") if n_tasks > 1 else edges.coalesce(1)
        )
        leaders = materialize(
            partitioned.withColumns(hash_cols)
            .mapInArrow(_find_local_leaders, "node long, draw long, leader long")
            .groupBy("node")
            .agg(F.min_by("leader", "draw").alias("leader"))
        )
        leaders_by_pass.append(leaders)
        if n_tasks == 1:
            break
        edges = normalize_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", leaders), "b", leaders
            )
        )

    # Composing the mappings in reverse order keeps each join as small as the pass it belongs to.
    labels = leaders_by_pass.pop() if leaders_by_pass else edges.toDF("node", "leader")
    for leaders in reversed(leaders_by_pass):
        labels = materialize(_replace_with_leaders(leaders, "leader", labels))
    component_ids = stage(
        labels.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return join_lookup(labels, component_ids, ["leader"]).select("node", "component")
