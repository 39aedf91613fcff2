"""Joins for large tables with skewed join keys."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.operators.staging import Staged, override_settings, stage, task_count

# Unless its row count is known beforehand, a key with at most this many rows is never salted.
ROWS_PER_KEY_SETTING = "spark.tianguis.rowsPerKey"
DEFAULT_ROWS_PER_KEY = 250_000
# With known row counts, finding the hot keys costs nothing, so much smaller ones are worth salting.
MIN_ROWS_PER_SALT = 100
SALTS_PER_TASK = 8
# Keys of unknown size are counted in hash buckets, enough of them that a hot bucket holds few other keys.
BUCKETS_PER_SALT = 16
LOOKUP_BYTES_PER_TASK = 64 << 20
# The Bloom filter has one 64-bit word for every few keys, up to a fixed size.
KEYS_PER_BLOOM_WORD = 4
MAX_BLOOM_WORDS = 1 << 20


def join_lookup(
    df: DataFrame,
    lookup: Staged,
    on: Sequence[str],
    how: str = "inner",
    rows_per_key: int | None = None,
) -> DataFrame:
    """Run an inner or left join that broadcasts ``lookup`` if it is small, and otherwise salts the hot keys."""
    if lookup.is_small():
        return df.join(F.broadcast(lookup.frame), list(on), how)
    return salted_join(df, lookup.frame, on, how, rows_per_key)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_key: int | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salted so that no key takes up more than a small part of a task.

    An extra pass over the keys of ``df``, including null, finds the hot hash buckets. Their rows are
    salted by source partition id, which is stable across task retries. Only the ``lookup`` rows in
    those buckets are replicated, once per salt value.
    """
    bucket, hot_buckets = _find_hot_buckets(df, on, rows_per_key)
    if not hot_buckets:
        return df.join(lookup.hint("merge"), list(on), how)
    return _join_with_salt(
        df, lookup, on, how, bucket, hot_buckets, F.spark_partition_id()
    )


@contextmanager
def join_on_array_elements(
    df: DataFrame,
    lookup: Staged,
    on: Sequence[str],
    array_col: str,
    add_lists: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[DataFrame]:
    """Yield an inner join on ``on`` and ``array_col``, which is an array in ``df`` and one element in ``lookup``.

    Both sides are partitioned by ``on`` alone, with the hot keys of ``df`` salted, and each array is exploded
    only in the task that joins it. It is therefore shuffled as one row, provided the join is computed inside
    the ``with`` block. The ``lookup`` rows for any one value of ``on`` must fit in a task.

    If given, ``add_lists`` (such as a broadcast join) adds the arrays to ``df`` after the shuffle.
    """
    bucket, hot_buckets = _find_hot_buckets(df, on)
    n_tasks = max(
        task_count(df.sparkSession), math.ceil(lookup.n_bytes / LOOKUP_BYTES_PER_TASK)
    )
    salted = _add_salt(df, lookup.frame, bucket, hot_buckets, F.spark_partition_id())
    left, right = (side.repartition(n_tasks, *on, "_share") for side in salted)
    exploded = (add_lists(left) if add_lists else left).withColumn(
        array_col, F.explode(array_col)
    )
    with override_settings(
        df.sparkSession, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        yield exploded.join(
            right.hint("shuffle_hash"), [*on, "_share", array_col]
        ).drop("_share")


def split_by_bloom_filter(
    df: DataFrame, lookup: Staged, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``lookup`` and rows whose key is not.

    Only the former need to be joined. The Bloom filter stays small however large ``lookup`` is.
    """
    key_hash = _key_hash(df, [key])
    n_words = min(MAX_BLOOM_WORDS, lookup.n_rows // KEYS_PER_BLOOM_WORD + 1)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(n_words)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = stage(
        lookup.frame.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    ).frame
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word", "left")
    might_match = bit_mask.bitwiseAND(F.coalesce("_bits", F.lit(0))) != 0
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)


def stage_groups(groups: DataFrame) -> Staged:
    """Stage a table with one row per key and that key's row count in ``n_rows``, for ``join_groups``."""
    return stage(groups, total=F.sum("n_rows"), largest=F.max("n_rows"))


def join_groups(
    df: DataFrame, groups: Staged, on: Sequence[str], salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates from ``stage_groups`` back to the rows with that key.

    The aggregates are expected to grow with the input, so this uses the same shuffle join at every size.
    Hot keys are salted by a hash of the ``salt_by`` column.
    """
    key_hash = _key_hash(df, on)
    hot_keys = _find_hot_keys(groups, key_hash, MIN_ROWS_PER_SALT)
    return _join_with_salt(
        df, groups.frame, on, how, key_hash, hot_keys, F.xxhash64(salt_by)
    )


def _find_hot_buckets(
    df: DataFrame, on: Sequence[str], rows_per_key: int | None = None
) -> tuple[Column, dict[int, list[int]]]:
    """Return the hash bucket expression and the buckets that need salting, in :func:`_find_hot_keys` format.

    With mostly unique keys, counting by key would shuffle as many rows as the join itself.
    """
    spark = df.sparkSession
    rows_per_key = rows_per_key or int(
        spark.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY))
    )
    bucket = F.pmod(
        _key_hash(df, on), F.lit(BUCKETS_PER_SALT * SALTS_PER_TASK * task_count(spark))
    )
    bucket_counts = df.groupBy(bucket.alias("_bucket")).agg(
        F.count("*").alias("n_rows")
    )
    large_buckets = stage_groups(bucket_counts.filter(F.col("n_rows") > rows_per_key))
    return bucket, _find_hot_keys(large_buckets, F.col("_bucket"), rows_per_key)


def _key_hash(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, cast to its types in ``df`` so that both sides produce the same hash."""
    return F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType.simpleString()) for name in on)
    )


def _find_hot_keys(
    key_counts: Staged, key: Column, min_rows_per_salt: int
) -> dict[int, list[int]]:
    """Return the hashes of the keys that need salting, grouped by salt count rounded up to a power of two.

    Each salt covers a fixed fraction of all rows, so fewer than ``SALTS_PER_TASK`` keys per task can exceed it.
    """
    total_salts = SALTS_PER_TASK * task_count(key_counts.frame.sparkSession)
    rows_per_salt = max(
        min_rows_per_salt, (key_counts.facts["total"] or 0) / total_salts
    )
    if (key_counts.facts["largest"] or 0) <= rows_per_salt:
        return {}
    n_salts = F.pow(2, F.ceil(F.log2(F.col("n_rows") / rows_per_salt))).cast("int")
    hot_keys = (
        key_counts.frame.filter(F.col("n_rows") > rows_per_salt)
        .groupBy(n_salts)
        .agg(F.collect_list(key))
    )
    return dict(hot_keys.take(total_salts))


def _join_with_salt(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    key: Column,
    hot_keys: dict[int, list[int]],
    salt_source: Column,
) -> DataFrame:
    left, right = _add_salt(df, lookup, key, hot_keys, salt_source)
    return left.join(right.hint("merge"), [*on, "_share"], how).drop("_share")


def _add_salt(
    df: DataFrame,
    lookup: DataFrame,
    key: Column,
    hot_keys: dict[int, list[int]],
    salt_source: Column,
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``df`` row one salt value in ``_share``, and replicate each ``lookup`` row for every salt of its key."""
    cases = (
        F.when(F.expr(f"_key IN ({', '.join(f'{key_hash}L' for key_hash in keys)})"), n)
        for n, keys in hot_keys.items()
    )
    n_salts = F.coalesce(*cases, F.lit(1))
    left, right = (
        side.withColumn("_key", key).withColumn("_shares", n_salts)
        for side in (df, lookup)
    )
    left = left.select(*df.columns, F.pmod(salt_source, "_shares").alias("_share"))
    right = right.select(
        *lookup.columns,
        F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)).alias("_share"),
    )
    return left, right
