import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import documents, apply_random_edits, generate_text
from tianguis.llm import jobs
from tianguis.llm.corpus import Corpus
from tianguis.llm.prefix_free import PrefixFreeParse
from tianguis.llm.repeats import find_repeats, remove_repeats
from tianguis.llm.texts import Texts


def brute_force_remove_repeats(texts, width):
    """Yield each text's removed spans and remaining bytes after removing all repeated `width`-byte windows."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + width]
        for data in encoded_texts
        for i in range(len(data) - width + 1)
    )
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                removal_mask[i : i + width] = b"x" * width
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        ), remaining_bytes


def assert_matches_brute_force(spark, rows, width, **options):
    actual = find_repeats(
        documents(spark, rows, ["row", "anchor", "kept", "version"]), width, **options
    ).collect()
    expected = brute_force_remove_repeats([text for _, text in rows], width)
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ) == Counter(
        (doc_id, *result) for (doc_id, _), result in zip(rows, expected, strict=True)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"b", b"\0", b"abab", b"aaaaaaaaa\xff"]), max_size=40
        ),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 40),
    st.integers(1, 9),
    st.integers(1, 12),
)
def test_prefix_free_parse_suffix_array_matches_naive_sort(
    doc_fragments, depth, trigger_bytes, modulus
):
    texts = Texts.of(
        pa.array([b"".join(fragments) for fragments in doc_fragments] + [b"c" * depth])
    )
    window_starts = [
        i
        for start, stop in zip(texts.bounds, texts.bounds[1:])
        for i in range(start, stop - depth + 1)
    ]
    suffix_array, equals_next = PrefixFreeParse(
        texts, depth, trigger_bytes, modulus
    ).suffix_array(np.array(window_starts))
    sorted_windows = [texts.raw[i : i + depth] for i in suffix_array]
    assert sorted_windows == sorted(texts.raw[i : i + depth] for i in window_starts)
    assert equals_next.tolist() == [
        a == b for a, b in zip(sorted_windows, sorted_windows[1:])
    ]


def test_repetitive_text_produces_small_dictionary():
    rng = random.Random(1)
    text = generate_text(rng, 1000)
    texts = Texts.of(pa.array([apply_random_edits(rng, text, 2) for _ in range(50)]))
    assert len(PrefixFreeParse(texts, 400).dictionary.raw) < 0.1 * len(texts.raw)


@pytest.mark.parametrize(("width", "bucket_bytes"), [(400, 1 << 17), (48, 300)])
def test_finds_duplicates_shared_passages_and_periodic_text_across_bucket_sizes(
    spark, width, bucket_bytes
):
    rng = random.Random(width)
    passage = generate_text(rng, 90)
    original = generate_text(rng, 600)
    texts = [
        generate_text(rng, 30) + passage + generate_text(rng, 30) for _ in range(40)
    ]
    texts += [
        original,
        original,
        *(apply_random_edits(rng, original, 5) for _ in range(10)),
    ]
    texts += [generate_text(rng, 200) for _ in range(20)]
    texts += [
        "ab " * 300 + "cd " * 100,
        "z" * width,
        "y" * (width + 1),
        "x" * 5000,
        passage + " or " + passage,
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), width, bucket_bytes=bucket_bytes
    )


def test_handles_edge_cases(spark):
    rng = random.Random(2)
    short_text = generate_text(rng, 40).encode()[:49].decode(errors="ignore")
    split_text, duplicate_text, long_text = (
        generate_text(rng, n) for n in (14, 30, 60_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"1{short_text}2"),
        (4, f"3{short_text}4"),
        (5, split_text[:35]),
        (6, split_text[35:70]),
        (7, split_text),
    ]
    rows += [
        (8, duplicate_text),
        (8, duplicate_text),
        (8, generate_text(rng, 30)),
        (None, generate_text(rng, 30)),
        (None, long_text[70_000:70_200]),
        (0, long_text),
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_handles_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_remove_repeats_preserves_columns_and_utf8_boundaries(spark):
    # é and è share their first byte, and é and © their last: leftover bytes must not form a new character.
    passage = generate_text(random.Random(3), 20)
    docs_df = documents(
        spark,
        [f"aé{passage}éb", f"c©{passage}èd", None, "left alone"],
        ["row", "spans", "a.b"],
    )
    cleaned_df = remove_repeats(docs_df, 40)
    assert cleaned_df.columns == docs_df.columns
    assert {row.doc_id: row.text for row in cleaned_df.collect()} == {
        0: "ab",
        1: "cd",
        2: None,
        3: "left alone",
    }


def test_repeated_passages_job_recovers_from_lost_shuffle_output(
    spark, small_tables, losing_shuffles
):
    report = jobs.repeated_passages(spark, small_tables).collect()
    rows = Corpus(spark, small_tables).documents.collect()
    expected = {
        (
            row.doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for row, (spans, remaining_bytes) in zip(
            rows,
            brute_force_remove_repeats([row.text for row in rows], 400),
            strict=True,
        )
        for n_bytes in [len(row.text.encode())]
    }
    assert set(map(tuple, report)) == expected


def test_repeats_below_removal_threshold_are_reported_but_not_removed(spark):
    # Synthetic passages: 51 words in 101 bytes, 60 words in 299 bytes, 100 words in 599 bytes and 50 words in 99 bytes.
    at_word_threshold, below_word_threshold = (
        " ".join(random.Random(n).choices("abcdefghij", k=n)) for n in (51, 50)
    )
    short_text, long_text = (
        " ".join(map(str, range(start, start + n)))
        for start, n in ((1000, 60), (20000, 100))
    )
    texts = [
        at_word_threshold,
        f"x {at_word_threshold} y",
        short_text,
        f"{short_text} z {long_text}",
        long_text,
        below_word_threshold,
        below_word_threshold,
        "left alone",
        None,
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    actual = (
        find_repeats(docs_df, 400, report_bytes=200, report_words=51)
        .sort("doc_id")
        .collect()
    )
    assert [row.n_repeated for row in actual] == [101, 101, 299, 898, 599, 0, 0, 0, 0]
    assert [bytes(row.kept) for row in actual] == [
        remaining_bytes for _, remaining_bytes in brute_force_remove_repeats(texts, 400)
    ]
