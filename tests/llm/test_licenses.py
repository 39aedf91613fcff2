import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import documents, generate_text
from tianguis.llm import jobs
from tianguis.llm.corpus import Corpus
from tianguis.llm.license_texts import MENTIONS, LICENSE_PARAGRAPHS
from tianguis.llm.licenses import scan_licenses
from tianguis.llm.suffix_automaton import SuffixAutomaton

TOKENS = st.lists(st.integers(0, 3), max_size=12)


def reference_mentions(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = {label: name.lower().split() for label, name in MENTIONS.items()}
    return len(words), [
        (label, i)
        for i in range(len(words))
        for label, phrase in phrases.items()
        if words[i : i + len(phrase)] == phrase
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_matching_statistics_and_end_positions_match_brute_force(sequences, tokens):
    def find_end_positions(pattern):
        positions = (
            (seq_id, stop)
            for seq_id, sequence in enumerate(sequences)
            for stop in range(len(sequence) + 1)
        )
        return [
            (seq_id, stop)
            for seq_id, stop in positions
            if sequences[seq_id][:stop][-len(pattern) :] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for stop, (length, state) in enumerate(automaton.matching_statistics(tokens), 1):
        assert length == max(
            (
                n
                for n in range(1, stop + 1)
                if find_end_positions(tokens[stop - n : stop])
            ),
            default=0,
        )
        assert not length or automaton.ends[state] == find_end_positions(
            tokens[stop - length : stop]
        )


def test_edited_license_matches_are_merged_into_one_span(spark):
    rng = random.Random(1)
    edited_license = (
        LICENSE_PARAGRAPHS["mit"]
        .replace("this software", "Acme Widgets 2")
        .replace("free of charge", "gratis")
    )
    texts = [
        f"{generate_text(rng, 40)} {text} {generate_text(rng, 40)}"
        for text in (
            edited_license,
            LICENSE_PARAGRAPHS["lgpl"],
            LICENSE_PARAGRAPHS["gpl"],
        )
    ]
    texts += [
        LICENSE_PARAGRAPHS["mit"][:100],
        "Licensed under CC BY-NC-SA 4.0. All rights reserved",
        "licensed under the sun",
    ]
    doc_spans = [row.spans for row in scan_licenses(documents(spark, texts)).collect()]
    labels = [[span.label for span in spans] for spans in doc_spans]
    assert labels == [
        ["mit"],
        ["lgpl"],
        ["gpl"],
        [],
        ["cc-by-nc-sa", "all-rights-reserved"],
        [],
    ]
    assert (doc_spans[0][0].start, doc_spans[0][0].stop) == (
        40,
        40 + reference_mentions(edited_license)[0],
    )
    assert 0.9 < doc_spans[0][0].coverage < 1 == doc_spans[1][0].coverage


def test_mentions_match_reference_on_edge_cases(spark):
    rng = random.Random(2)
    fragments = [
        *"MIT mit_ license LICENSE apache gnu licenseé -".split(),
        "general public",
        "licensed under the",
        "\n",
    ]
    texts = [
        None,
        "",
        "mit",
        "license",
        "mit license",
        "mit license",
        generate_text(rng, 400_000) + " Apache-License",
    ]
    texts += [" ".join(rng.choices(fragments, k=30)) for _ in range(100)]
    rows = [(None if i == 4 else i // 2, text) for i, text in enumerate(texts)]
    actual = scan_licenses(documents(spark, rows, ["spans", "n_words"])).collect()
    assert [(row.n_words, [*map(tuple, row.mentions)]) for row in actual] == [
        reference_mentions(text) for text in texts
    ]


def test_handles_empty_input_and_text_without_licenses(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert [
        row.spans
        for row in scan_licenses(documents(spark, [None, "zzz", "the"])).collect()
    ] == [[], [], []]


def test_license_report_job_end_to_end(spark, small_tables):
    texts = {
        row.doc_id: row.text for row in Corpus(spark, small_tables).documents.collect()
    }
    report = jobs.license_report(spark, small_tables).collect()
    assert len(report) == len(texts)
    for row in report:
        n_words, mentions = reference_mentions(texts[row.doc_id])
        starts = [start for _, start in mentions]
        labels = {label for label, _ in mentions}
        assert row[1:5] == (
            n_words,
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(sorted(labels))
        assert labels <= set(row.labels.split(",")) and (0 < row.score <= 1) == bool(
            row.labels
        )
        assert ("cc-by-nc" in row.labels) == ("CC BY-NC 4.0" in texts[row.doc_id])
