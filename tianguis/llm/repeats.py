"""Exact substring deduplication across a corpus, using suffix arrays built by prefix-free parsing.

A corpus-wide suffix array does not fit on one machine, and unrelated text does not need to be ordered.
Suffixes are therefore partitioned into buckets by their first ``min_bytes`` bytes, the *window*:

1. A window's *anchor* (minimizer) is the minimum hash of its short substrings, so equal windows have equal
   anchors. Adjacent windows usually share an anchor and are shuffled together as one *segment*.
2. Segments are counted by anchor and fingerprint, without their text. A segment with a unique anchor
   cannot match any other, and duplicate segments need only one representative.
3. The distinct segments of each anchor are sent to the same task. This text is highly repetitive and is
   sorted by ``prefix_free``. A window is repeated if it equals an adjacent window in sort order.
4. A skewed anchor with too much text for one task is split across several buckets. The distinct windows of
   each bucket go through these steps again with longer substrings to separate them. In the final pass
   the whole window is hashed as the anchor.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tianguis.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    run_start_mask,
    to_list_array,
    parent_indices,
    chunk_ranges,
    concat_ranges,
    run_offsets,
)
from tianguis.llm.corpus import DOCUMENT_KEY, document_key
from tianguis.llm.prefix_free import classify_windows, rolling_hashes
from tianguis.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_text_batches,
    rebatch_by_group,
    with_row_struct,
)
from tianguis.llm.texts import LETTERS_AND_DIGITS, NOT_WHITE_SPACE, Texts
from tianguis.operators.joins import join_groups, stage_groups
from tianguis.operators.staging import repartition_across_cores, stage

BUCKET_BYTES = 1 << 17
WINDOWS_PER_SEGMENT = 2048
HASH_BATCH_SIZE = 1 << 16

# A chunk is identified by its document and its byte offset in that document, `base`.
CHUNK_KEY = [*DOCUMENT_KEY, "base"]
CHUNK_KEY_SCHEMA = "doc_key long, version long, base int"
RUN_COLUMNS = [*DOCUMENT_KEY, "first", "n_windows"]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_into_segments(
    batches: Batches, min_bytes: int, anchor_bytes: int
) -> Iterator[Columns]:
    """Split each chunk's windows into runs that share an anchor. ``recurs`` flags runs in which it reappears."""
    hashes_per_window = min_bytes - anchor_bytes + 1
    for batch, texts in iter_text_batches(batches):
        n_positions = len(texts.raw) - min_bytes + 1
        if n_positions <= 0:
            continue
        anchors = np.empty(n_positions, np.uint64)
        ends_with_anchor = np.empty(n_positions, bool)
        for start in range(0, n_positions, HASH_BATCH_SIZE):
            block = slice(start, start + HASH_BATCH_SIZE)
            hashes = rolling_hashes(
                texts.raw[start : block.stop + min_bytes - 1], anchor_bytes
            )
            anchors[block] = _sliding_minima(hashes, hashes_per_window)
            ends_with_anchor[block] = hashes[hashes_per_window - 1 :] == anchors[block]

        window_ends = np.maximum(texts.bounds[1:] - min_bytes + 1, texts.bounds[:-1])
        is_boundary = np.append(run_start_mask(anchors), True)
        is_boundary[np.minimum(np.append(texts.bounds, window_ends), n_positions)] = (
            True
        )
        boundaries = np.flatnonzero(is_boundary)
        for run in np.flatnonzero(np.diff(boundaries) > WINDOWS_PER_SEGMENT):
            is_boundary[boundaries[run] : boundaries[run + 1] : WINDOWS_PER_SEGMENT] = (
                True
            )
        boundaries = np.flatnonzero(is_boundary)
        recurs = np.logical_or.reduceat(
            ends_with_anchor & ~is_boundary[:-1], boundaries[:-1]
        )

        row_idx = texts.text_of(boundaries[:-1])
        in_bounds = boundaries[:-1] < window_ends[row_idx]
        row_idx, starts, stops = (
            row_idx[in_bounds],
            boundaries[:-1][in_bounds],
            boundaries[1:][in_bounds],
        )
        spans = zip(starts.tolist(), (stops + min_bytes - 1).tolist(), strict=True)
        fingerprints = np.fromiter(
            (xxhash.xxh3_64_intdigest(texts.raw[a:b]) for a, b in spans),
            np.uint64,
            len(row_idx),
        )
        yield {name: batch[name].take(row_idx) for name in CHUNK_KEY} | {
            "first": batch["base"].to_numpy()[row_idx] + starts - texts.bounds[row_idx],
            "n_windows": stops - starts,
            "anchor": anchors[starts].view(np.int64),
            "fingerprint": fingerprints.view(np.int64),
            "recurs": recurs[in_bounds],
        }


def _count_occurrences() -> Column:
    """Count segments as ``n_rows``. A segment that may contain an internal repeat counts twice."""
    return F.sum(1 + F.col("recurs").cast("int")).alias("n_rows")


def _find_candidate_segments(
    chunks: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments that may contain a repeated window."""
    split_fn = partial(
        _split_into_segments, min_bytes=min_bytes, anchor_bytes=anchor_bytes
    )
    schema = f"{CHUNK_KEY_SCHEMA}, first int, n_windows int, anchor long, fingerprint long, recurs boolean"
    segments = stage(map_batches(chunks, split_fn, schema)).frame
    anchor_counts = segments.groupBy("anchor").agg(_count_occurrences())
    candidates = join_groups(
        segments,
        stage_groups(anchor_counts.filter("n_rows > 1")),
        ["anchor"],
        "doc_key",
    )
    return stage(candidates.drop("n_rows")).frame


def _extract_slices(batches: Batches, min_bytes: int) -> Iterator[Columns]:
    for batch, texts in iter_text_batches(batches):
        slices = batch["wanted"].flatten()
        row_idx = parent_indices(
            lengths_to_offsets(batch["wanted"].value_lengths().to_numpy())
        )
        starts = (
            texts.bounds[row_idx]
            + slices.field("first").to_numpy()
            - batch["base"].to_numpy()[row_idx]
        )
        stops = starts + slices.field("n_windows").to_numpy() + min_bytes - 1
        yield {name: batch[name].take(row_idx) for name in DOCUMENT_KEY} | {
            "base": slices.field("first"),
            "bucket": slices.field("bucket"),
            "crowded": slices.field("crowded"),
            "text": [
                texts.raw[a:b]
                for a, b in zip(starts.tolist(), stops.tolist(), strict=True)
            ],
        }


def _assign_buckets(
    chunks: DataFrame,
    distinct_segments: DataFrame,
    min_bytes: int,
    bucket_bytes: int | None,
) -> DataFrame:
    """Return the segments to sort as chunks with a ``bucket``. ``crowded`` flags anchors split across buckets."""
    n_buckets = (
        F.ceil(F.sum(F.col("n_windows") + min_bytes) / bucket_bytes)
        if bucket_bytes
        else F.lit(1)
    )
    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        _count_occurrences(), n_buckets.alias("n_buckets")
    )
    bucket = F.xxhash64("anchor", F.pmod("fingerprint", "n_buckets"))
    slices = (
        join_groups(
            distinct_segments,
            stage_groups(anchor_sizes.filter("n_rows > 1")),
            ["anchor"],
            "fingerprint",
        )
        .withColumns({"bucket": bucket, "crowded": F.col("n_buckets") > 1})
        .groupBy(*CHUNK_KEY)
        .agg(
            F.collect_list(F.struct("first", "n_windows", "bucket", "crowded")).alias(
                "wanted"
            )
        )
    )
    source_chunks = chunks.join(slices.hint("merge"), CHUNK_KEY).dropDuplicates(
        CHUNK_KEY
    )
    schema = f"{CHUNK_KEY_SCHEMA}, bucket long, crowded boolean, text binary"
    return map_batches(
        source_chunks, partial(_extract_slices, min_bytes=min_bytes), schema
    )


def _windows_to_runs(
    segments: pa.RecordBatch,
    texts: Texts,
    positions: np.ndarray,
    with_bytes: int | None = None,
) -> Columns:
    """Merge consecutive windows into runs, including their ``text`` if the window length ``with_bytes`` is given."""
    row_idx = texts.text_of(positions)
    run_bounds = run_offsets(positions - np.arange(len(positions)), row_idx)
    starts, row_idx, n_windows = (
        positions[run_bounds[:-1]],
        row_idx[run_bounds[:-1]],
        np.diff(run_bounds),
    )
    spans = zip(starts.tolist(), n_windows.tolist(), strict=True)
    return {name: segments[name].take(row_idx) for name in DOCUMENT_KEY} | {
        "first": segments["base"].to_numpy()[row_idx] + starts - texts.bounds[row_idx],
        "n_windows": n_windows,
        "text": (
            [texts.raw[a : a + n + with_bytes - 1] for a, n in spans]
            if with_bytes
            else pa.nulls(len(row_idx))
        ),
    }


def _sort_buckets(batches: Batches, min_bytes: int) -> Iterator[Columns]:
    """Sort several whole buckets at a time. Yield repeated runs, plus runs with ``text`` that need another pass."""
    for batch, bucket_bounds in rebatch_by_group(batches, "bucket"):
        for start, stop in chunk_ranges(
            np.diff(Texts.of(batch["text"]).bounds[bucket_bounds]), 2 * BUCKET_BYTES
        ):
            segments = batch.slice(
                bucket_bounds[start], bucket_bounds[stop] - bucket_bounds[start]
            )
            texts = Texts.of(segments["text"])
            is_skewed = segments["crowded"].to_numpy(zero_copy_only=False)
            repeated, distinct = classify_windows(texts, min_bytes)
            yield _windows_to_runs(segments, texts, repeated)
            if is_skewed.any():
                yield _windows_to_runs(
                    segments,
                    texts,
                    distinct[is_skewed[texts.text_of(distinct)]],
                    with_bytes=min_bytes,
                )


def _find_repeated_runs(
    chunks: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Find runs of ``n_windows`` repeated windows, each starting at byte offset ``first`` of its document."""
    results = []
    for anchor_bytes in sorted(
        {max(1, min_bytes // 6), min_bytes - min_bytes // 16, min_bytes}
    ):
        candidates = _find_candidate_segments(chunks, min_bytes, anchor_bytes)
        representative = F.min(
            F.struct(*CHUNK_KEY, "first", "n_windows", "recurs")
        ).alias("one")
        distinct_segments = stage_groups(
            candidates.groupBy("anchor", "fingerprint").agg(
                F.count("*").alias("n_rows"), representative
            )
        )
        duplicates = join_groups(
            candidates, distinct_segments, ["anchor", "fingerprint"], "doc_key"
        ).filter("n_rows > 1")

        # When the anchor covers the whole window, a bucket holds at most one single-byte run of each length.
        bucket_limit = bucket_bytes if anchor_bytes < min_bytes else None
        buckets = _assign_buckets(
            chunks,
            distinct_segments.frame.select("anchor", "fingerprint", "one.*"),
            min_bytes,
            bucket_limit,
        )
        buckets = repartition_across_cores(buckets, "bucket").sortWithinPartitions(
            "bucket"
        )
        schema = "doc_key long, version long, first int, n_windows int, text binary"
        runs = stage(
            map_batches(buckets, partial(_sort_buckets, min_bytes=min_bytes), schema),
            n_open=F.count("text"),
        )

        results += [
            stage(duplicates.select(*RUN_COLUMNS)).frame,
            runs.frame.filter("text is null").select(*RUN_COLUMNS),
        ]
        if not runs.facts["n_open"]:
            break
        chunks = runs.frame.filter("text is not null").select(
            *DOCUMENT_KEY, F.col("first").alias("base"), "text"
        )
    return reduce(DataFrame.unionByName, results)


def _run_boundaries(texts: Texts, word_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the offsets where runs of ``word_bytes`` start and stop, including the end offset."""
    in_class = texts.is_in(word_bytes)
    after = np.append(in_class, False)
    before = np.append(False, in_class)
    continues_run = after & before
    continues_run[texts.bounds] = False
    return after & ~continues_run, before & ~continues_run


def _fingerprint_short_passages(
    batches: Batches, min_bytes: int, min_words: int
) -> Iterator[Columns]:
    """Fingerprint each passage of ``min_words`` words that is shorter than a window."""
    for batch, texts in iter_text_batches(batches):
        word_boundaries = _run_boundaries(texts, NOT_WHITE_SPACE)
        word_starts, word_stops = map(np.flatnonzero, word_boundaries)
        last_starts = word_starts[min_words - 1 :]
        first_word = np.flatnonzero(
            last_starts - word_stops[: len(last_starts)] < min_bytes
        )
        if not len(first_word):
            continue
        last_word = first_word + min_words - 1

        # Punctuation may attach other text to the outer words. Pair each start with the nearest stop, and vice versa.
        token_starts, token_stops = map(
            np.flatnonzero,
            np.logical_or(word_boundaries, _run_boundaries(texts, LETTERS_AND_DIGITS)),
        )
        start_lo, start_hi = token_starts.searchsorted(
            [word_starts[first_word], word_stops[first_word]]
        )
        stop_lo, stop_hi = token_stops.searchsorted(
            [word_starts[last_word], word_stops[last_word]], "right"
        )
        starts = token_starts[
            np.append(
                concat_ranges(start_lo, start_hi - start_lo),
                np.repeat(start_hi - 1, stop_hi - stop_lo - 1),
            )
        ]
        stops = token_stops[
            np.append(
                np.repeat(stop_lo, start_hi - start_lo),
                concat_ranges(stop_lo + 1, stop_hi - stop_lo - 1),
            )
        ]

        row_idx = texts.text_of(starts)
        is_valid = (stops - starts < min_bytes) & (stops <= texts.bounds[row_idx + 1])
        row_idx, starts, stops = row_idx[is_valid], starts[is_valid], stops[is_valid]
        spans = zip(starts, stops, strict=True)
        fingerprints = np.fromiter(
            (xxhash.xxh3_128_digest(texts.raw[i:j]) for i, j in spans),
            "S16",
            len(row_idx),
        )
        yield {name: batch[name].take(row_idx) for name in DOCUMENT_KEY} | {
            "first": starts - texts.bounds[row_idx],
            "n_bytes": stops - starts,
            "fingerprint": to_binary_array(
                fingerprints.tobytes(), 16 * np.arange(len(row_idx) + 1)
            ),
        }


def _find_repeated_short_runs(
    chunks: DataFrame, min_bytes: int, min_words: int
) -> DataFrame:
    """Return repeated short passages as runs. A run spans ``n_windows + min_bytes - 1`` bytes, so ``n_windows <= 0``."""
    fingerprint_fn = partial(
        _fingerprint_short_passages, min_bytes=min_bytes, min_words=min_words
    )
    passages = stage(
        map_batches(
            chunks,
            fingerprint_fn,
            "doc_key long, version long, first int, n_bytes int, fingerprint binary",
        )
    )
    counts = passages.frame.groupBy("fingerprint").agg(F.count("*").alias("n_rows"))
    repeated = join_groups(
        passages.frame,
        stage_groups(counts.filter("n_rows > 1")),
        ["fingerprint"],
        "first",
    )
    return stage(
        repeated.withColumn("n_windows", F.col("n_bytes") - min_bytes + 1).select(
            *RUN_COLUMNS
        )
    ).frame


def _merge_spans(
    runs: pa.Array, texts: Texts, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's sorted window runs into byte spans, returning their row indices, starts and stops."""
    row_idx = parent_indices(
        lengths_to_offsets(runs.value_lengths().fill_null(0).to_numpy())
    )
    starts = texts.bounds[row_idx] + runs.flatten().field("first").to_numpy()
    stops = np.maximum.accumulate(
        starts + runs.flatten().field("n_windows").to_numpy() + min_bytes - 1
    )
    is_span_start = run_start_mask(row_idx)
    is_span_start[1:] |= starts[1:] > stops[:-1]
    return (
        row_idx[is_span_start],
        starts[is_span_start],
        stops[np.roll(is_span_start, -1)],
    )


def _remove_spans(
    texts: Texts, row_idx: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    retained_spans = zip(
        [0, *stops.tolist()], [*starts.tolist(), len(texts.raw)], strict=True
    )
    removed_before = lengths_to_offsets(stops - starts)[
        np.searchsorted(row_idx, np.arange(len(texts) + 1))
    ]
    return to_binary_array(
        b"".join(texts.raw[start:stop] for start, stop in retained_spans),
        texts.bounds - removed_before,
    )


def _remove_byte_spans(batches: Batches, min_bytes: int) -> Iterator[Columns]:
    for batch, texts in iter_text_batches(batches):
        row_idx, starts, stops = _merge_spans(batch["runs"], texts, min_bytes)
        spans = pa.StructArray.from_arrays(
            [starts - texts.bounds[row_idx], stops - texts.bounds[row_idx]],
            ["start", "stop"],
        )
        yield {
            "row": batch["row"],
            "n_bytes": np.diff(texts.bounds),
            "spans": to_list_array(
                spans, np.searchsorted(row_idx, np.arange(len(texts) + 1))
            ),
            "kept": _remove_spans(texts, row_idx, starts, stops),
        }


def _remove_character_spans(batches: Batches, min_bytes: int) -> Iterator[Columns]:
    """Expand each span to UTF-8 character boundaries (at most three continuation bytes away) and remove it."""
    for batch, texts in iter_text_batches(batches):
        row_idx, starts, stops = _merge_spans(batch["runs"], texts, min_bytes)
        is_continuation = np.append(texts.data >> 6 == 0b10, False)
        is_continuation[texts.bounds] = False
        for _ in range(3):
            starts -= is_continuation[starts]
            stops += is_continuation[stops]
        starts[1:] = np.maximum(starts[1:], stops[:-1])
        yield {
            "row": batch["row"],
            "kept": _remove_spans(texts, row_idx, starts, stops),
        }


def _collect_sorted_runs(
    docs: DataFrame, min_bytes: int, bucket_bytes: int, min_words: int | None
) -> DataFrame:
    """Return the key and sorted ``runs`` of each document that has repeated windows."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    if min_words is not None and min_words < 2:
        raise ValueError("min_words must be at least 2.")
    chunks = docs.select(*document_key(), F.lit(0).alias("base"), "text")
    runs = _find_repeated_runs(chunks, min_bytes, bucket_bytes)
    if min_words:
        runs = runs.unionByName(_find_repeated_short_runs(chunks, min_bytes, min_words))
    return runs.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("first", "n_windows"))).alias("runs")
    )


def _with_runs(
    docs: DataFrame, min_bytes: int, bucket_bytes: int, min_words: int | None = None
) -> DataFrame:
    """Left join each document's ``text`` and ``row`` with the sorted ``runs`` of its repeated windows."""
    runs = _collect_sorted_runs(docs, min_bytes, bucket_bytes, min_words)
    return docs.select(*document_key(), "text", "row").join(
        runs.hint("merge"), DOCUMENT_KEY, "left"
    )


def _bytes_covered(min_bytes: int) -> Column:
    """Count the bytes covered by the sorted ``runs``, counting overlaps once."""

    def add_run(acc: Column, run: Column) -> Column:
        stop = F.greatest(acc["stop"], run["first"] + run["n_windows"] + min_bytes - 1)
        added_bytes = stop - F.greatest(acc["stop"], run["first"])
        return F.struct((acc["n"] + added_bytes).alias("n"), stop.alias("stop"))

    return F.aggregate("runs", F.expr("struct(0L AS n, 0L AS stop)"), add_run)["n"]


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_bytes: int = BUCKET_BYTES,
    report_bytes: int | None = None,
    report_words: int | None = None,
) -> DataFrame:
    """Find all bytes covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    For each (``doc_id``, ``text``) row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    (``start`` and ``stop`` as UTF-8 byte offsets) and the remaining bytes as ``kept``. Every occurrence is
    removed, including overlapping ones and those within one document. Matches never span documents.
    Duplicate segments are detected by two 64-bit hashes, and everything else is compared byte by byte.
    ``bucket_bytes`` limits how much text must be processed by a single task and does not affect the result.

    Setting ``report_bytes`` or ``report_words`` adds ``n_repeated``, the number of bytes in repeats of at least that
    many bytes or words, removed or not. This reveals passages too short to remove, but requires a second search.

    Null text is treated as empty, and texts are never truncated. Null and duplicate ids are passed through, and
    duplicate rows count as repeats. Other columns are ignored. Empty input yields empty output.
    """
    packed = docs.select("doc_id", "text", F.struct("doc_id").alias("row"))
    result_schema = StructType.fromDDL(
        "n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    )
    annotated = _with_runs(packed, min_bytes, bucket_bytes)
    if report_bytes or report_words:
        window_bytes = report_bytes or min_bytes
        report_runs = _collect_sorted_runs(
            packed, window_bytes, bucket_bytes, report_words
        )
        repeat_sizes = report_runs.select(
            *DOCUMENT_KEY, _bytes_covered(window_bytes).alias("n_repeated")
        )
        row_with_count = F.col("row").withField(
            "n_repeated", F.coalesce("n_repeated", F.lit(0))
        )
        annotated = annotated.join(
            repeat_sizes.hint("merge"), DOCUMENT_KEY, "left"
        ).withColumn("row", row_with_count)
    deduplicated = map_batches(
        annotated,
        partial(_remove_byte_spans, min_bytes=min_bytes),
        StructType([annotated.schema["row"], *result_schema]),
    )
    return deduplicated.select("row.*", *result_schema.names)


def summarize_repeats(repeats: DataFrame) -> DataFrame:
    """Replace ``spans`` and ``kept`` in the output of ``find_repeats`` with counts and a SHA-256 digest."""
    return repeats.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        *repeats.drop("doc_id", "n_bytes", "spans", "kept").columns,
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_bytes: int = BUCKET_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving all rows and columns of ``docs``.

    If ``min_words`` is set, repeated passages of that many words are also removed, regardless of byte length.
    Words are split on whitespace, and these passages are matched by a 128-bit hash.

    Characters partially covered by a span are removed entirely. Null text stays null.
    """
    row_with_empty_text = F.col("row").withField("text", F.substring("text", 1, 0))
    packed = with_row_struct(docs, "doc_id", "text").withColumn(
        "row", row_with_empty_text
    )
    schema = StructType([packed.schema["row"], *StructType.fromDDL("kept binary")])
    annotated = _with_runs(packed, min_bytes, bucket_bytes, min_words)
    deduplicated = map_batches(
        annotated, partial(_remove_character_spans, min_bytes=min_bytes), schema
    )
    updated_row = F.col("row").withField(
        "text", F.concat("row.text", F.col("kept").cast("string"))
    )
    return deduplicated.select(updated_row.alias("row")).select("row.*")
