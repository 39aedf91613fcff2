import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import documents, generate_text
from tianguis.llm import jobs
from tianguis.llm.corpus import Corpus
from tianguis.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from tianguis.llm.texts import Texts
from tianguis.llm.tokens import Encoder, read_tokenizer

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\x85\u2003\u3000\x1c\xad'à…😀a7.×",
    "  ",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_tokenizer(jobs.TOKENIZER_FILE)


def make_reference_encoder(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous from offset 0."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    encoder = Encoder(read_tokenizer(name))
    reference_encode = make_reference_encoder(read_tokenizer(name))

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        token_ids, offsets = encoder.encode(Texts.of(pa.array(texts, pa.string())))
        assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
            reference_encode(text) for text in texts
        ]

    assert_matches_reference()


@given(st.lists(st.integers(1, 11), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(level, length):
        counts = np.append(packer.counts, 0)
        counts[level] -= 1
        counts[level + length] += 1
        return (counts[1:12] ** 2).sum()

    packer = SumOfSquaresPacker(12)
    for doc_id, length in enumerate(lengths):
        feasible_levels = [
            level for level in range(13 - length) if level == 0 or packer.counts[level]
        ]
        assert packer.best_level(length) == min(
            feasible_levels, key=lambda level: (sum_of_squares(level, length), -level)
        )
        packer.add(doc_id, length)
    chunks = [chunk for sequence in packer.close(12) for chunk in sequence]
    assert sorted(chunks) == [
        (doc_id, 0, length) for doc_id, length in enumerate(lengths)
    ]


def test_packing_round_trips_edge_cases(spark, vocabulary):
    rng = random.Random(1)
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(rng, 50_000)),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (5, " a" * 63),
    ]
    rows += [(10 + i, generate_text(rng, rng.randint(1, 60))) for i in range(200)]
    packed_df = pack_documents(
        documents(spark, rows, ["ids", "offset"]), vocabulary, 1, capacity=64, max_gap=2
    )
    chunks = packed_df.collect()
    reference_encode = make_reference_encoder(vocabulary)

    actual = Counter(
        (chunk.doc_id, chunk.start + i, token)
        for chunk in chunks
        for i, token in enumerate(np.frombuffer(chunk.ids, "<u4"))
    )
    assert actual == Counter(
        (doc_id, i, token)
        for doc_id, text in rows
        for i, token in enumerate([*reference_encode(text), 1])
    )
    assert (
        max(get_sequence_lengths(chunks)) == 64
        and sum(length < 62 for length in get_sequence_lengths(chunks)) <= 3
    )

    tokens_by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        tokens_by_sequence[chunk.sequence_id] += np.frombuffer(
            chunk.ids, "<u4"
        ).tolist()
    assert {
        row.sequence_id: row.input_ids
        for row in assemble_sequences(packed_df, -1, 64).collect()
    } == {
        sequence_id: ids if len(ids).bit_count() == 1 else ids + [-1] * (64 - len(ids))
        for sequence_id, ids in tokens_by_sequence.items()
    }


def test_handles_empty_input(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, 1).collect() == []


def test_pack_sequences_job_end_to_end(spark, small_tables, vocabulary):
    reference_encode = make_reference_encoder(vocabulary)
    tokens_by_doc = {
        row.doc_id: np.array([*reference_encode(row.text), 1], "<u4")
        for row in Corpus(spark, small_tables).documents.collect()
    }
    chunks = jobs.pack_sequences(spark, small_tables).collect()
    doc_offsets = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        doc_offsets[chunk.doc_id] += chunk.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert (
        max(get_sequence_lengths(chunks)) == 2048
        and np.mean(get_sequence_lengths(chunks)) > 0.99 * 2048
    )
