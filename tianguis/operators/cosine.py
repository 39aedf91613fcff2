"""Exact top-k cosine similarity between profiles over a shared set of features.

Nearly all profiles have some common feature, so joining on features would produce every pair, once
per feature. Instead the matrix product is computed tile by tile: a task multiplies two blocks of
bounded size and emits only the top k of each row.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tianguis.operators.ranking import top_k
from tianguis.operators.staging import (
    Staged,
    register_pickle_by_value,
    repartition_across_cores,
    stage,
)

PROFILES_PER_BLOCK = 1536
FEATURES_PER_PRODUCT = 1024
DECIMALS = 9

register_pickle_by_value(__name__)


def _dense(block: pa.Table, features: pa.Array) -> np.ndarray:
    """Build the block's dense weight matrix over ``features``. Other features go to an extra column that is dropped."""
    entries = block["entries"].combine_chunks()
    feature, weight = entries.flatten().flatten()
    columns = pc.index_in(feature, features).fill_null(len(features)).to_numpy()
    matrix = np.zeros((len(block), len(features) + 1))
    matrix[entries.value_parent_indices().to_numpy(), columns] = weight.to_numpy()
    return matrix[:, :-1]


def _top_k_in_tile(k: int, left: pa.Table, right: pa.Table) -> pa.Table:
    """Return the ``k`` most similar profiles in ``right`` for each profile in ``left``."""
    if not len(left) or not len(right):
        empty_ids = (left if len(left) else right)["id"][:0]
        return pa.table(
            {
                "id": empty_ids,
                "other_id": empty_ids,
                "similarity": pa.array([], pa.float64()),
            }
        )
    right = right.sort_by("id")
    features = pc.unique(left["entries"].combine_chunks().flatten().field("feature"))
    dot_products = np.zeros((len(left), len(right)))
    for start in range(0, len(features), FEATURES_PER_PRODUCT):
        feature_batch = features[start : start + FEATURES_PER_PRODUCT]
        dot_products += _dense(left, feature_batch) @ _dense(right, feature_batch).T
    self_index = (
        pc.index_in(left["id"], right["id"].combine_chunks()).fill_null(-1).to_numpy()
    )
    dot_products[self_index >= 0, self_index[self_index >= 0]] = 0

    scaled_similarity = np.floor(
        dot_products / np.outer(left["norm"], right["norm"]) * 10**DECIMALS + 0.5
    )
    # The fraction breaks ties in favour of the earlier column, which is the lower id.
    sort_key = np.where(
        dot_products > 0, np.arange(len(right)) / len(right) - scaled_similarity, np.inf
    )
    effective_k = min(k, len(right))
    rows = np.repeat(np.arange(len(left)), effective_k)
    columns = np.argpartition(sort_key, effective_k - 1)[:, :effective_k].ravel()
    has_overlap = dot_products[rows, columns] > 0
    rows = rows[has_overlap]
    columns = columns[has_overlap]
    return pa.table(
        {
            "id": left["id"].take(rows),
            "other_id": right["id"].take(columns),
            "similarity": scaled_similarity[rows, columns] / 10**DECIMALS,
        }
    )


def _packed(profiles: DataFrame) -> Staged:
    weight = F.col("weight").cast("double").alias("weight")
    entries = F.collect_list(F.struct("feature", weight)).alias("entries")
    return stage(
        profiles.groupBy("id").agg(
            entries, F.sqrt(F.sum(weight * weight)).alias("norm")
        )
    )


def most_similar(
    profiles: DataFrame,
    k: int,
    candidates: DataFrame | None = None,
    profiles_per_block: int = PROFILES_PER_BLOCK,
) -> DataFrame:
    """Return, for each ``id``, the ``k`` most similar other profiles that share a feature with it.

    Both inputs have one row per ``id`` and ``feature`` with a positive ``weight``; the candidates
    default to the profiles themselves. The result has ``other_id``, ``similarity`` to nine
    decimals, and ``rank``, with ties going to the lowest id.
    """
    left = _packed(profiles)
    right = left if candidates is None else _packed(candidates)
    n_row_blocks, n_column_blocks = (
        max(math.ceil(side.n_rows / profiles_per_block), 1) for side in (left, right)
    )

    def group_by_tile(
        side: Staged, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ) -> GroupedData:
        bucketed = side.frame.withColumn(
            block_col, F.pmod(F.hash("id"), F.lit(n_blocks))
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        # toDF assigns new attribute ids to avoid ambiguity, as both sides may come from the same DataFrame.
        return repartition_across_cores(
            replicated.toDF(*replicated.columns), "_row", "_column"
        ).groupBy("_row", "_column")

    id_type = profiles.schema["id"].dataType.simpleString()
    tile_top_k = (
        group_by_tile(left, "_row", n_row_blocks, "_column", n_column_blocks)
        .cogroup(group_by_tile(right, "_column", n_column_blocks, "_row", n_row_blocks))
        .applyInArrow(
            partial(_top_k_in_tile, k),
            f"id {id_type}, other_id {id_type}, similarity double",
        )
    )
    return top_k(tile_top_k, ["id"], [F.desc("similarity"), "other_id"], k)
