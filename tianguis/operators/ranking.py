"""Ranks, running totals and quantiles per group, without ever sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tianguis.operators.joins import join_lookup
from tianguis.operators.staging import stage


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, keys, order_by, 1, "_place").drop("_place")


def top_k_by_count(
    counts: DataFrame, key_col: str, count_col: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the global top ``k`` rows by descending ``count_col``, then ascending ``key_col``, ranked from 1."""
    entry = F.struct(
        (-F.col(count_col)).alias("against"), key_col, F.struct("*").alias("row")
    )
    return (
        counts.orderBy(F.desc(count_col), key_col)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries"))
        .select((F.col("pos") + 1).alias(rank_col), "col.row.*")
    )


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted rows to the non-null value with the highest count, taking the lowest value on ties."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("against"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]


def weighted_mode_count(value_col: str, count_col: str) -> Column:
    """Aggregate to the count of the value that :func:`weighted_mode` selects, or 0 if there is none."""
    return F.max(F.when(F.col(value_col).isNotNull(), F.col(count_col)).otherwise(0))


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
    lead: str | None = None,
) -> DataFrame:
    """Add the running total of ``weight`` in each group; a weight of 1 gives row numbers.

    Rows are range-partitioned, so a very large group spans many partitions. Each partition is summed
    independently and then offset by the total of the preceding ones. ``lead`` names an ``order_by``
    column whose value in the group's next row is added as ``next_<lead>``. Keys must not be null.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned = stage(partitioned).frame
    partition_keys = [*keys, "_slice"]

    partition_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(weight).alias("_weight"), F.min(F.struct(*order_by)).alias("_first"))
        .select(
            *partition_keys,
            F.sum("_weight")
            .over(partition_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_before"),
            F.lead(F.col("_first")[lead] if lead else F.lit(None).cast("int"))
            .over(partition_window)
            .alias("_after"),
        )
        .filter(F.col("_before").isNotNull() | F.col("_after").isNotNull())
    )

    row_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    local_total = F.sum(weight).over(
        row_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    new_cols = {output_col: local_total + F.coalesce("_before", F.lit(0))}
    if lead:
        new_cols[f"next_{lead}"] = F.coalesce(F.lead(lead).over(row_window), "_after")
    # Only a partition's first and last groups can cross its boundaries, so it has at most two offset rows.
    return (
        partitioned.join(F.broadcast(offsets), partition_keys, "left")
        .withColumns(new_cols)
        .select(*df.columns, *new_cols)
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``median`` and size ``n`` from cumulative counts, without collecting its values."""
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_times"))
    cumulative_counts = stage(
        with_running_total(value_counts, keys, [value_col], F.col("_times"), "_up_to")
    ).frame
    group_sizes = stage(
        cumulative_counts.groupBy(*keys).agg(F.max("_up_to").alias("n"))
    )
    spans_midpoint = F.col("n").between(
        2 * (F.col("_up_to") - F.col("_times")), 2 * F.col("_up_to")
    )
    return (
        join_lookup(cumulative_counts, group_sizes, keys)
        .filter(spans_midpoint)
        .groupBy(*keys, "n")
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias("median"))
    )
