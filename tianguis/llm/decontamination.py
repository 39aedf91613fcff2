"""Detect benchmark items in training documents, even when numbers, names and units have been changed.

Items and documents are both converted to ``templates``, and their short token windows are joined by hash.
Windows that match at the same relative offset form an alignment. It counts only if its slots are consistent:
names and quantities in the item must map one-to-one to those in the document.
A window that is mostly slots is widened until it has the minimum number of plain (non-slot) words.

Documents are never shuffled. A bounded-size Bloom filter discards nearly all windows that cannot match,
so the join receives little more than the true matches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.llm.corpus import DOCUMENT_KEY, document_key
from tianguis.llm.tasks import Batches, Columns, map_batches, iter_text_batches
from tianguis.llm.templates import NAME, Templates, typed_hash
from tianguis.llm.texts import LETTERS_AND_DIGITS
from tianguis.operators.joins import join_lookup
from tianguis.operators.staging import Staged, stage

# The Bloom filter is capped at 32 MiB. A hash's low bits select a word; its 6-bit fields at these shifts select bits.
MAX_BLOOM_WORDS = 1 << 22
BLOOM_SHIFTS = (46, 52, 58)
WORD_CACHE_SIZE = 150_000

ITEM_SCHEMA = "item_id long, item_version long, n_words long, first_word long, last_word long, width int"
WINDOW_SCHEMA = "view int, window long, place long, slots array<long>"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows must cover ``min_words`` of the item, or the fraction ``min_coverage`` of a shorter one.
    An item shorter than a window must match in full; below ``shortest_item`` tokens it is too generic to
    match at all. ``min_consistency`` is the minimum fraction of one-to-one slot bindings.

    An item with too few plain words for any window must also match in full. It needs one plain word to be
    distinguishable from a table or a common phrase once its values are changed. If it is shorter than a
    window it needs two, and half of its tokens must be plain if names are changed as well.
    """

    window_tokens: int = 8
    shortest_item: int = 5
    min_words: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.75


def _templates(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Templates]]:
    cached_hash = lru_cache(WORD_CACHE_SIZE)(typed_hash)
    for batch, texts in iter_text_batches(batches):
        words = texts.with_plain_marks().words(LETTERS_AND_DIGITS)
        for templates in Templates.views(
            words.each(cached_hash, np.uint64), words.bounds
        ):
            yield batch, templates


def _whole_item_spans(
    templates: Templates, rule: ContaminationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of items that are too short, or have too few plain words, to split into windows."""
    starts = templates.bounds[:-1]
    stops = templates.bounds[1:]
    n_tokens = stops - starts
    n_plain = templates.n_plain(starts, stops)
    is_distinctive = (2 * n_plain >= n_tokens) | (
        (n_plain >= 2) & (templates.view < NAME)
    )
    is_sparse = (n_plain > 0) & (2 * n_plain < rule.window_tokens)
    mask = np.where(
        n_tokens < rule.window_tokens,
        is_distinctive & (n_tokens >= max(1, rule.shortest_item)),
        is_sparse,
    )
    return starts[mask], stops[mask]


def _item_windows(batches: Batches, rule: ContaminationRule) -> Iterator[Columns]:
    width = rule.window_tokens
    for batch, templates in _templates(batches):
        is_slot_heavy = templates.slot_heavy(width)
        regular = np.flatnonzero(~is_slot_heavy)
        slot_heavy = np.flatnonzero(is_slot_heavy)
        for starts, stops in [
            (regular, regular + width),
            *templates.widened(slot_heavy, width),
            _whole_item_spans(templates, rule),
        ]:
            windows = templates.windows(starts, stops)
            yield windows | {
                name: batch[name].take(windows["row"])
                for name in ("item_id", "item_version")
            }


def _candidates(
    templates: Templates, width: int, whole_widths: Sequence[int], widest: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the starts and stops of all document windows that could match an item window."""
    slot_heavy = np.flatnonzero(templates.slot_heavy(width))
    for window_width in {width, *whole_widths}:
        n_positions = len(templates.symbols) - window_width + 1
        starts = (
            np.arange(n_positions)
            if window_width <= width
            else slot_heavy[slot_heavy < n_positions]
        )
        yield starts, starts + window_width
    for starts, stops in (
        templates.widened(slot_heavy, width) if len(slot_heavy) else ()
    ):
        within_max_width = stops - starts <= widest
        yield starts[within_max_width], stops[within_max_width]


def _document_windows(
    batches: Batches,
    width: int,
    whole_widths: Sequence[int],
    widest: int,
    bloom: Broadcast,
) -> Iterator[Columns]:
    for batch, templates in _templates(batches):
        for starts, stops in _candidates(templates, width, whole_widths, widest):
            hashes = templates.hashes(starts, stops)
            bits = bloom.value[hashes.view(np.int64) & (len(bloom.value) - 1)]
            hits = np.flatnonzero(bits)
            for shift in BLOOM_SHIFTS:
                hits = hits[bits[hits] >> (hashes[hits] >> shift & 63) & 1 == 1]
            windows = templates.windows(starts[hits], stops[hits])
            yield windows | {
                name: batch[name].take(windows["row"]) for name in DOCUMENT_KEY
            }


def _build_bloom_filter(windows: Staged) -> np.ndarray:
    bloom = np.zeros(min(MAX_BLOOM_WORDS, 8 << windows.n_rows.bit_length()), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(window, {shift}) & 63))"
        for shift in BLOOM_SHIFTS
    )
    word_index = F.col("window").bitwiseAND(len(bloom) - 1).alias("word")
    nonzero_words = (
        windows.frame.groupBy(word_index)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom.view(np.uint64)


def _collect_array_union(array_col: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def _find_matched_items(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Aggregate matching windows into the (document, item) pairs that satisfy the rule.

    If a pair's longest alignment is inconsistent, the document asks a different question with the same
    wording. In that case only verbatim overlap counts.
    """
    pair_keys = [*DOCUMENT_KEY, "item_id", "item_version", "n_words"]
    alignments = matches.groupBy(
        *pair_keys, "view", F.col("place") - F.col("item_place")
    ).agg(
        _collect_array_union(F.sequence("first_word", "last_word")).alias("covered"),
        _collect_array_union(F.arrays_zip("item_slots", "slots")).alias("bindings"),
    )
    distinct_counts = [
        F.array_size(F.array_distinct(f"bindings.{side}"))
        for side in ("item_slots", "slots")
    ]
    is_consistent = F.least(*distinct_counts) >= rule.min_consistency * F.array_size(
        "bindings"
    )

    def count_covered_words(condition: Column) -> Column:
        return F.array_size(_collect_array_union(F.when(condition, F.col("covered"))))

    n_verbatim = count_covered_words(F.array_size("bindings") == 0)
    is_longest_consistent = F.max_by(
        is_consistent, F.struct(F.array_size("covered"), is_consistent)
    )
    n_covered = F.when(
        is_longest_consistent, count_covered_words(is_consistent)
    ).otherwise(n_verbatim)
    return (
        alignments.groupBy(*pair_keys)
        .agg(n_covered.alias("n_covered"), (n_verbatim < n_covered).alias("altered"))
        .withColumn("coverage", F.col("n_covered") / F.col("n_words"))
        .filter(
            (F.col("n_covered") >= rule.min_words)
            | (F.col("coverage") >= rule.min_coverage)
        )
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> Staged:
    """Return one row per contaminated document key, with its matched item count and highest-coverage item."""
    items = benchmark.select(
        "item_id", F.xxhash64("text").alias("item_version"), "text"
    )
    item_windows = map_batches(
        items, partial(_item_windows, rule=rule), f"{ITEM_SCHEMA}, {WINDOW_SCHEMA}"
    )
    item_windows = item_windows.withColumnsRenamed(
        {"place": "item_place", "slots": "item_slots"}
    )
    whole_width = F.when(
        F.col("last_word") - F.col("first_word") + 1 == F.col("n_words"), F.col("width")
    )
    item_lookup = stage(
        item_windows,
        whole_widths=F.collect_set(whole_width),
        widest=F.coalesce(F.max("width"), F.lit(0)),
    )

    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_lookup))
    extract_windows = partial(
        _document_windows, width=rule.window_tokens, bloom=bloom, **item_lookup.facts
    )
    texts = docs.select(*document_key(), "text")
    doc_windows = stage(
        map_batches(
            texts, extract_windows, f"doc_key long, version long, {WINDOW_SCHEMA}"
        )
    )

    matched_items = _find_matched_items(
        join_lookup(doc_windows.frame, item_lookup, ["view", "window"]), rule
    )
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("order"), "item_id", "coverage", "altered")
    ).alias("best")
    contaminated = matched_items.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("n_items"), best_match
    )
    return stage(
        contaminated.select(
            *DOCUMENT_KEY, "n_items", "best.item_id", "best.coverage", "best.altered"
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Flag whether each row (``doc_id``, ``text``) contains an item from ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated`` and ``n_items``. For the item with the highest coverage (lowest id on
    a tie), also returns its ``item_id``, its word ``coverage``, and whether parameters were ``altered``. Case,
    punctuation and whitespace are ignored.

    Null and empty texts on either side never match. Long texts are not truncated. Each row is evaluated on
    its own text, even if its id is null or duplicated. Duplicate items count once. Other columns are ignored.
    If the benchmark is empty, no rows are flagged. Empty input produces empty output.
    """
    keyed = docs.select("doc_id", *document_key())
    return join_lookup(
        keyed, _find_contaminated_docs(docs, benchmark, rule), DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("altered", F.lit(False)).alias("altered"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all columns."""
    keyed = docs.select(*document_key(), F.struct("*").alias("row"))
    flagged = join_lookup(
        keyed, _find_contaminated_docs(docs, benchmark, rule), DOCUMENT_KEY, "left"
    )
    return flagged.filter("n_items is null").select("row.*")
