"""Pairwise item co-occurrence counts, computed on bitmaps instead of basket by basket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.operators.staging import stage_lookup, repartition_across_cores, stage

ITEMS_PER_TILE = 256


def co_occurrence(
    memberships: DataFrame,
    item_col: str,
    basket_col: str,
    within: Sequence[str] = (),
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return basket counts ``n_both``, ``n_a`` and ``n_b`` for each pair of items ``a`` < ``b`` sharing a basket.

    A basket is identified by the integer ``basket_col`` and the ``within`` columns; duplicates are ignored.
    Rows are first aggregated to one 64-bit mask per item and block of 64 baskets, so that one AND compares
    64 baskets. A block with many items is split into tiles, each with its own join key.
    """
    block_keys = [*within, "_run"]
    masks = stage(
        memberships.groupBy(
            *within,
            F.shiftright(basket_col, 6).alias("_run"),
            F.col(item_col).alias("item"),
        ).agg(F.bit_or(F.expr(f"shiftleft(1L, {basket_col} & 63)")).alias("mask"))
    ).frame
    tile_counts = stage_lookup(
        masks.groupBy(*block_keys).agg(
            F.ceil(F.count("*") / items_per_tile).alias("_tiles")
        )
    )
    tiled = masks.join(tile_counts, block_keys).select(
        *block_keys,
        F.pmod(F.xxhash64("item"), F.col("_tiles")),
        F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)),
        "item",
        "mask",
    )
    tile_keys = [*block_keys, "_row", "_column"]
    left = repartition_across_cores(
        tiled.toDF(*block_keys, "_row", "_column", "a", "mask_a"), *tile_keys
    )
    right = repartition_across_cores(
        tiled.toDF(*block_keys, "_column", "_row", "b", "mask_b"), *tile_keys
    )
    shared_mask = F.col("mask_a").bitwiseAND(F.col("mask_b"))
    item_counts = stage_lookup(
        masks.groupBy("item").agg(F.sum(F.bit_count("mask")).alias("n"))
    )
    return (
        left.join(right.hint("merge"), tile_keys)
        .filter((shared_mask != 0) & (F.col("a") < F.col("b")))
        .groupBy("a", "b")
        .agg(F.sum(F.bit_count(shared_mask)).alias("n_both"))
        .join(item_counts.toDF("a", "n_a"), "a")
        .join(item_counts.toDF("b", "n_b"), "b")
        .select("a", "b", "n_both", "n_a", "n_b")
    )
