"""Pack tokenized documents into training sequences with the Sum-of-Squares bin packing algorithm.

The algorithm tracks the number of partially filled sequences at each fill level. Each incoming document
is assigned to the level that minimizes the sum of squared counts. This keeps gaps of all sizes
available, so later documents often fill a sequence exactly.

See Csirik et al., "On the Sum-of-Squares algorithm for bin packing", 2006.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    chunk_ranges,
)
from tianguis.llm.tasks import (
    Batches,
    Columns,
    map_text_column,
    map_batches,
    iter_text_batches,
)
from tianguis.llm.texts import Texts
from tianguis.llm.tokens import Encoder

# A task flushes all its sequences after this many tokens to bound memory usage.
TOKENS_PER_RUN = 1 << 23
TOKENS_PER_BATCH = 1 << 19
SEQUENCES_PER_TASK = 1 << 36

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    """A slice of ``length`` tokens from the document at index ``doc``, beginning at token ``start``."""

    doc: int
    start: int
    length: int


PackedSequence = list[Piece]


def _sequence_length(window: PackedSequence) -> int:
    return sum(piece.length for piece in window)


class SumOfSquaresPacker:
    """Online bin packer that places pieces into sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity, np.int32)
        self._open: list[list[PackedSequence]] = [[] for _ in range(capacity)]
        self._full: list[PackedSequence] = []

    def best_level(self, length: int) -> int:
        """Return the best fill level for ``length`` more tokens, or 0 for a new sequence. Ties go to the fullest."""
        max_level = self.capacity - length
        cost_delta = 1 - 2 * self.counts[: max_level + 1]
        cost_delta[0] = 0
        cost_delta[:max_level] += 1 + 2 * self.counts[length:]
        cost_delta[1:][self.counts[1 : max_level + 1] == 0] = np.iinfo(np.int32).max
        return max_level - int(cost_delta[::-1].argmin())

    def add(self, doc: int, n_tokens: int) -> None:
        """Add a document. A long document fills whole sequences, and only its remainder is bin-packed."""
        length = n_tokens % self.capacity
        self._full += [
            [Piece(doc, start, self.capacity)]
            for start in range(0, n_tokens - length, self.capacity)
        ]
        if not length:
            return
        level = self.best_level(length)
        sequence = self._open[level].pop() if level else []
        self.counts[level] -= level > 0
        sequence.append(Piece(doc, n_tokens - length, length))
        if level + length == self.capacity:
            self._full.append(sequence)
        else:
            self._open[level + length].append(sequence)
            self.counts[level + length] += 1

    def close(self, max_gap: int) -> list[PackedSequence]:
        """Return all sequences, filling remaining gaps larger than ``max_gap`` from the emptiest sequences."""
        sequences = [sequence for level in reversed(self._open) for sequence in level]
        target = 0
        while target < len(sequences) - 1:
            gap = self.capacity - _sequence_length(sequences[target])
            if gap <= max_gap:
                target += 1
                continue
            doc, start, length = sequences[-1].pop()
            sequences[target].append(Piece(doc, start, min(gap, length)))
            if length > gap:
                sequences[-1].append(Piece(doc, start + gap, length - gap))
            elif not sequences[-1]:
                sequences.pop()
        return self._full + sequences


def _runs(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Tokenize documents and yield their ids and tokens in runs of about ``TOKENS_PER_RUN`` tokens."""
    doc_ids, tokens, n_tokens = [], [], 0
    for rows, texts in iter_text_batches(batches):
        ids, bounds = encoder.encode(texts)
        ids = np.insert(ids, bounds[1:], end_id)
        doc_ids += rows["doc_id"].to_pylist()
        tokens += np.split(ids, bounds[1:-1] + np.arange(1, len(texts)))
        n_tokens += len(ids)
        if n_tokens >= TOKENS_PER_RUN:
            yield doc_ids, tokens
            doc_ids, tokens, n_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, tokens


def _assign_offsets(
    sequences: Iterable[PackedSequence], first_id: int
) -> Iterator[tuple[int, ...]]:
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for piece in sequence:
            yield *piece, sequence_id, offset
            offset += piece.length


def _pack_partition(
    batches: Batches, tokenizer: str, capacity: int, end_id: int, max_gap: int
) -> Iterator[Columns]:
    next_id = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
    for doc_ids, tokens in _runs(batches, Encoder(tokenizer), end_id):
        packer = SumOfSquaresPacker(capacity)
        for doc, ids in enumerate(tokens):
            packer.add(doc, len(ids))
        sequences = packer.close(max_gap)
        pieces = np.array(list(_assign_offsets(sequences, next_id)))
        next_id += len(sequences)

        for batch_start, batch_stop in chunk_ranges(pieces[:, 2], TOKENS_PER_BATCH):
            docs, starts, lengths, sequence_ids, offsets = pieces[
                batch_start:batch_stop
            ].T.tolist()
            ids = np.concatenate(
                [
                    tokens[doc][start : start + length]
                    for doc, start, length in zip(docs, starts, lengths, strict=True)
                ]
            )
            yield {
                "doc_id": [doc_ids[doc] for doc in docs],
                "start": starts,
                "length": lengths,
                "doc_tokens": [len(tokens[doc]) for doc in docs],
                "sequence_id": sequence_ids,
                "offset": offsets,
                "ids": to_binary_array(
                    ids.astype("<u4"), 4 * lengths_to_offsets(lengths)
                ),
            }


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    max_gap: int = 16,
) -> DataFrame:
    """Tokenize each row (``doc_id``, ``text``), append ``end_id`` and pack it into sequences of ``capacity``.

    ``tokenizer`` is the content of a vocabulary file; see ``tokens.read_tokenizer``. Returns one row per
    piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, the ``sequence_id``,
    the ``offset`` in that sequence, and the token ``ids`` as little-endian unsigned 32-bit integers.

    Each partition is packed independently in ``doc_id`` order, so there is no shuffle and task retries are
    deterministic. At most one sequence per partition, and per 8 million tokens, is underfilled by more than
    ``max_gap`` tokens. With ``max_gap=capacity``, a document that fits in one sequence is never split.

    A null or empty text becomes the single token ``end_id``. Texts are never truncated. Null ids and
    duplicate rows are packed like any other row. Other columns are ignored; empty input produces empty output.
    """
    if capacity < 1 or max_gap < 0:
        raise ValueError("capacity must be positive, and max_gap must not be negative.")
    sorted_docs = docs.select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    ).sortWithinPartitions("doc_id", "text")
    pack_fn = partial(
        _pack_partition,
        tokenizer=tokenizer,
        capacity=capacity,
        end_id=end_id,
        max_gap=max_gap,
    )
    return map_batches(sorted_docs, pack_fn, PIECES_SCHEMA)


def _unpack_input_ids(ids: Texts) -> Columns:
    return {"input_ids": to_list_array(np.frombuffer(ids.raw, "<u4"), ids.bounds // 4)}


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``doc_ids``, ``piece_lengths`` and ``input_ids``.

    The piece lengths give the document boundaries for attention masking. A sequence is padded to ``capacity``
    unless its length is a power of two, in which case it can be batched with others of that length.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "input_ids"))
    ).alias("parts")
    unpacked = map_text_column(
        pieces, _unpack_input_ids, "input_ids array<int>", column="ids"
    )
    ids = F.flatten("parts.input_ids")
    n_tokens = F.array_size(ids)
    pad_length = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens)
    return (
        unpacked.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("piece_lengths"),
            F.concat(ids, F.array_repeat(F.lit(pad_id), pad_length)).alias("input_ids"),
        )
    )
