"""Helpers for running vectorised code in Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tianguis.llm.arrays import chunk_ranges, run_offsets
from tianguis.llm.texts import Texts

# Vectorised processing needs tens of bytes of memory per byte of text.
TEXT_BATCH_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, pa.Array | np.ndarray | Sequence]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that yields name-to-column mappings, casting its output to ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def cast_column(
        values: pa.Array | np.ndarray | Sequence, dtype: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [
                    cast_column(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                arrow_schema.names,
            )
        # Python workers are reused and would otherwise hold this task's peak memory indefinitely.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def iter_text_batches(
    batches: Batches, column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield (rows, texts) in chunks of about ``TEXT_BATCH_BYTES``. An oversized text gets its own chunk."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in chunk_ranges(sizes, TEXT_BATCH_BYTES):
            chunk = batch.slice(start, stop - start)
            yield chunk, Texts.of(chunk[column])


def map_text_column(
    df: DataFrame, func: Callable[[Texts], Columns], schema: str, column: str = "text"
) -> DataFrame:
    """Replace a text column with the columns computed by ``func``, which must return one row per text."""
    passthrough_schema = df.drop(column).schema

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch, texts in iter_text_batches(batches, column):
            yield {name: batch[name] for name in passthrough_schema.names} | dict(
                func(texts)
            )

    return map_batches(
        df,
        process_partition,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
    )


def with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that nests all input columns to avoid name collisions."""
    return docs.select(*columns, F.struct("*").alias("row"))


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (batch, group offsets) with no group split across batches. Input must be sorted by the numeric keys."""
    pending: list[pa.RecordBatch] = []

    def concat_pending() -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(pending)
        return combined, run_offsets(*(combined[key].to_numpy() for key in keys))

    for batch in batches:
        last_group_start = run_offsets(*(batch[key].to_numpy() for key in keys))[-2]
        if last_group_start:
            pending.append(batch.slice(0, last_group_start))
            yield concat_pending()
            pending.clear()
        pending.append(batch.slice(last_group_start))
    if pending:
        yield concat_pending()


def iter_groups(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. Input must be sorted by the numeric keys."""
    for batch, offsets in rebatch_by_group(batches, *keys):
        for start, stop in pairwise(offsets.tolist()):
            yield batch.slice(start, stop - start)
