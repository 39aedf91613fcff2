"""Materialize intermediate results once, with size metrics, in storage that survives executor loss."""

import atexit
import json
import math
import shutil
import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

BROADCAST_LIMIT_SETTING = "spark.tianguis.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 64 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tianguis-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only in local mode may the setting be missing. A temporary folder then stands in until Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _create_temp_folder())
    return sc.getCheckpointDir()


def unique_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for when the caller specifies no output path."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Staged:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    facts: dict[str, Any]

    def is_small(self, growth: float = 1) -> bool:
        """Return whether the measured size, times ``growth``, is under the broadcast threshold."""
        threshold = self.frame.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT_BYTES)
        )
        return self.n_bytes * growth < int(threshold)

    def derive(self, df: DataFrame, growth: float = 1) -> "Staged":
        """Wrap ``df`` without measuring it, given that it is at most ``growth`` times the size of this DataFrame."""
        return Staged(
            df, math.ceil(self.n_rows * growth), math.ceil(self.n_bytes * growth), {}
        )

    def derive_or_stage(self, df: DataFrame, growth: float = 1) -> "Staged":
        """Use ``derive`` if its size bound already allows a broadcast; otherwise stage ``df`` to measure it."""
        return self.derive(df, growth) if self.is_small(growth) else stage(df)

    def broadcast_if_small(
        self, derived_df: DataFrame | None = None, growth: float = 1
    ) -> DataFrame:
        """Return the DataFrame as the lookup side of a join, with a broadcast hint if it is small.

        Otherwise hint a sort-merge join, whose skewed partitions adaptive execution splits. If given,
        ``derived_df`` is used instead; it must derive from this DataFrame and be at most ``growth`` times its size.
        """
        df = self.frame if derived_df is None else derived_df
        return F.broadcast(df) if self.is_small(growth) else df.hint("merge")


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return 8 + _sum_field_bytes(
            [_estimate_bytes(value[field.name], field.dataType) for field in data_type]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.coalesce(F.array_size(value).cast("long") * 8 + 24, F.lit(8))
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            value,
            F.lit(24).cast("long"),
            lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
        )
        return F.coalesce(total, F.lit(8))
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value) + 16, F.lit(8))
    return 8


def _sum_field_bytes(sizes: list[Column | int]) -> Column | int:
    fixed_bytes = 8 + sum(size for size in sizes if isinstance(size, int))
    return sum((size for size in sizes if isinstance(size, Column)), fixed_bytes)


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stage(df: DataFrame, **extra_metrics: Column) -> Staged:
    """Eagerly write ``df`` to a reliable checkpoint and collect size metrics in the same pass.

    ``extra_metrics`` are additional aggregates, returned in ``facts``: numbers, strings or short lists of them.
    Upstream shuffle files are cleaned up, since they are no longer needed after the checkpoint.
    """
    shared_folder(df.sparkSession)
    row_bytes = _sum_field_bytes(
        [_estimate_bytes(F.col(field.name), field.dataType) for field in df.schema]
    )
    metric_exprs = {
        "n_rows": F.count("*"),
        "n_bytes": F.sum(F.lit(row_bytes)),
        **extra_metrics,
    }
    # Observe by name: an Observation object would leave the session unserializable, which breaks MLlib.
    with override_settings(df.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        observed = df.observe(
            "measures", *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    checkpointed = observed.checkpoint()
    metrics = json.loads(
        observed._jdf.queryExecution().observedMetrics().apply("measures").json()
    )
    return Staged(
        checkpointed, metrics.pop("n_rows"), metrics.pop("n_bytes") or 0, metrics
    )


def stage_lookup(df: DataFrame) -> DataFrame:
    """Stage the lookup side of a join and broadcast it if small, to avoid shuffling the large side."""
    return stage(df).broadcast_if_small()


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage by writing ``df`` to Parquet in the shared folder and reading it back.

    Use this for iterative self-joins: a checkpoint keeps the planner's size estimate,
    which would be squared on every iteration.
    """
    path = unique_output_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """One task per core, or ``spark.sql.shuffle.partitions`` if that was set higher for large data."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1),
    )


def with_shuffle_partitions(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Use at least ``min_partitions`` for shuffles run in this context, if that exceeds the default parallelism.

    Adaptive partition coalescing is then disabled: it considers compressed bytes, not the work done per task.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(max(min_partitions, task_count(spark))),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return override_settings(
        spark,
        settings if min_partitions > spark.sparkContext.defaultParallelism else {},
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a fan-out; based on input size alone, Spark would use a single task."""
    return df.repartition(task_count(df.sparkSession), *keys)


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but each expression is evaluated once per row.

    The optimizer inlines a projected expression into every downstream filter and join key that uses it.
    It does not inline through a generator, so expensive columns are wrapped in a single-row generator.
    """
    row = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(row))
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the task functions of a module or package by value, so that executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
