"""Helpers for collecting shuffle metrics from the Spark plans executed by a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


class ShuffleMetrics(NamedTuple):
    n_rows: int
    n_bytes: int
    n_tasks: int


def _find_shuffles(plan) -> Iterator[ShuffleMetrics]:
    node_name = plan.nodeName()
    if node_name == "Exchange":
        n_rows, n_bytes = (
            plan.metrics().apply(metric).value()
            for metric in ("shuffleRecordsWritten", "dataSize")
        )
        yield ShuffleMetrics(n_rows, n_bytes, plan.numPartitions())
    if node_name == "AdaptiveSparkPlan":
        yield from _find_shuffles(plan.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from _find_shuffles(plan.plan())
    else:
        children = plan.children()
        for i in range(children.size()):
            yield from _find_shuffles(children.apply(i))


@contextmanager
def record_shuffles() -> Iterator[list[ShuffleMetrics]]:
    """Record shuffle metrics for every DataFrame checkpointed, collected or written to Parquet inside the block."""
    shuffles = []
    original_parquet = DataFrameWriter.parquet

    def instrument_action(action):
        def wrapper(df):
            result = action(df)
            shuffles.extend(_find_shuffles(df._jdf.queryExecution().executedPlan()))
            return result

        return wrapper

    def collect_and_write(writer, path):
        writer._df.collect()
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", instrument_action(DataFrame.checkpoint))
        patch.setattr(DataFrame, "collect", instrument_action(DataFrame.collect))
        patch.setattr(DataFrameWriter, "parquet", collect_and_write)
        yield shuffles


def total_bytes(shuffles: list[ShuffleMetrics]) -> int:
    return sum(shuffle.n_bytes for shuffle in shuffles)
