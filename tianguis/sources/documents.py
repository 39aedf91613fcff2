"""Write text documents of any size, such as JSON with huge arrays, without holding a whole one in memory.

The input is fragments: rows of ``request_id``, ``section``, ``item`` and ``text``. Sections are written
in numeric order. Within a section, fragments are ordered by ``item`` and joined with commas.

Fragments are rendered, sorted and concatenated into chunks in parallel, so the single task that writes
a document only copies its chunks to the file in order. For small inputs, each fragment is its own
chunk; the output differs only in whitespace.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tianguis.operators.staging import (
    Staged,
    register_pickle_by_value,
    repartition_across_cores,
)

# Number of low bits of a monotonically increasing id that hold the 0-based row index within a partition.
_ROW_BITS = 33

register_pickle_by_value(__name__)


def _concat_arrow_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        key_changed = (np.diff(batch["request_id"]) != 0) | (
            np.diff(batch["section"]) != 0
        )
        offsets = np.flatnonzero(np.r_[True, key_changed, True]).astype(np.int32)
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["text"]),
            pa.scalar(",", batch["text"].type),
        )
        yield batch.drop_columns("text").take(offsets[:-1]).append_column("text", texts)


def _concat_fragments(fragments: DataFrame) -> DataFrame:
    sort_keys = ["request_id", "section", "item"]
    sorted_fragments = fragments.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    numbered = sorted_fragments.select(
        "request_id", "section", F.monotonically_increasing_id().alias("item"), "text"
    )
    return numbered.mapInArrow(_concat_arrow_fragments, numbered.schema)


def _build_document_chunks(fragments: Staged) -> DataFrame:
    """Return each document's ``text`` as consecutive rows in one partition; ``opens`` flags the first row."""
    prev_section = F.lag("section").over(
        Window.partitionBy("request_id").orderBy("section", "item")
    )
    text = F.concat(F.when(prev_section == F.col("section"), ",").otherwise(""), "text")
    chunks = repartition_across_cores(
        fragments.frame if fragments.is_small() else _concat_fragments(fragments.frame),
        "request_id",
    )
    return chunks.select(
        "request_id", prev_section.isNull().alias("opens"), text.alias("text")
    )


def write_document_files(fragments: Staged, path: str) -> None:
    """Write each document as a single file in the partition folder ``request_id=<id>``."""
    _build_document_chunks(fragments).drop("opens").write.option(
        "maxRecordsPerFile", 0
    ).partitionBy("request_id").text(path)


def write_document_lines(fragments: Staged, path: str) -> None:
    """Write one document per line, many per file. Chunks are separated by a space, which JSON ignores."""
    is_first_in_file = F.monotonically_increasing_id() % (1 << _ROW_BITS) == 0
    line_break = F.when(~is_first_in_file & F.col("opens"), "\n").otherwise("")
    _build_document_chunks(fragments).select(
        F.concat(line_break, "text")
    ).write.options(maxRecordsPerFile=0, lineSep=" ").text(path)
