"""Tests for toxicity scoring. All insults and sentences here are synthetic test data."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import documents, apply_random_edits, generate_text
from tianguis.llm import jobs
from tianguis.llm.corpus import Corpus
from tianguis.llm.lexicon import FuzzyLexicon
from tianguis.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, label int"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def collect_toxicity_scores(spark, texts, model=None):
    return [
        row.score
        for row in score_toxicity(documents(spark, texts), model or ToxicityModel())
        .sort("doc_id")
        .collect()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.text("abñ", min_size=1, max_size=6), st.integers(0, 2)),
    st.lists(st.text("abñc", max_size=7)),
)
def test_fuzzy_lexicon_finds_closest_term(max_edits, words):
    lexicon = FuzzyLexicon(max_edits)
    for word in words:
        candidates = [
            (edit_distance(word, term), term)
            for term in max_edits
            if edit_distance(word, term) <= max_edits[term]
        ]
        assert lexicon.closest(word) == min(candidates, default=None)


def test_flags_misspelled_insults_but_not_similar_benign_words(spark):
    toxic_texts = [
        "You stupid idiot.",
        "you stoopid, stupd idiiot",
        "You 1d10t, m0r0n!!",
        "you are a stuuuuupid id*ot",
    ]
    benign_texts = [
        "You know the idiom of the witch and her batch.",
        "Scunthorpe has 1337 oxymorons.",
    ]
    scores = collect_toxicity_scores(spark, toxic_texts + benign_texts)
    assert min(scores[:4]) >= 0.3 and max(scores[4:]) < 0.05


def test_quoted_insults_score_lower_than_direct_insults(spark):
    texts = [
        "So you are a stupid moron now.",
        "So he is a stupid moron now.",
        'So he is a "stupid moron" now.',
    ]
    texts += [
        "So he is a “stupid moron” now.",
        'So he said a "stupid moron" now.',
        'So he is a "stupid moron now.',
    ]
    texts += ['"So" he is a stupid moron "now".']
    (
        second_person,
        unquoted,
        quoted,
        curly_quoted,
        reported_speech,
        unclosed_quote,
        between_quotes,
    ) = collect_toxicity_scores(spark, texts)
    assert (
        second_person > unquoted > 0.3 > reported_speech
        and unquoted > quoted == curly_quoted > reported_speech
        and unclosed_quote == between_quotes == unquoted
    )


def test_learns_terms_from_labels_but_not_from_near_duplicates(spark):
    rng = random.Random(1)
    duplicate_text = "zanzibar grobnik " + generate_text(rng, 300)
    texts = [generate_text(rng, 60) + " grobnib" * (i % 20 == 0) for i in range(400)]
    texts += [
        f"{generate_text(rng, 30)} grobnik {generate_text(rng, 30)} Grobnik"
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, duplicate_text, 1) for _ in range(30)]
    labels = [(i, int(i >= 400)) for i in range(len(texts))] + [
        (None, 1),
        (0, None),
        (1, 1),
        (2, 0),
        (3, 7),
    ]
    model = fit_toxicity(
        documents(spark, texts, ["label", "family"]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert (
        model.terms["grobnik"] == pytest.approx(1)
        and "zanzibar" not in model.terms
        and "grobnib" in model.harmless
    )
    misspelled_score, benign_score = collect_toxicity_scores(
        spark, ["grobnick and grobnyk", "grobnib and grobnib"], model
    )
    assert misspelled_score > 0.3 > benign_score


def test_handles_edge_cases(spark):
    long_text = generate_text(random.Random(2), 400_000) + " idiot" * 500
    rows = [
        (1, None),
        (2, ""),
        (None, "you stupid idiot"),
        (3, "fine"),
        (3, "fine"),
        (4, long_text),
        (5, "!!! $$$"),
    ]
    docs_df = documents(spark, rows, ["score", "row"])
    assert [
        row.n_hits for row in score_toxicity(docs_df, ToxicityModel()).collect()
    ] == [0, 0, 2, 0, 0, 500, 0]
    assert (
        drop_toxic(docs_df, ToxicityModel()).collect()
        == docs_df.filter("doc_id in (1, 2, 3, 5)").collect()
    )


def test_handles_empty_documents_and_labels(spark):
    model = fit_toxicity(documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert model == ToxicityModel() and collect_toxicity_scores(spark, [], model) == []


def test_held_out_accuracy(spark, large_tables):
    held_out_df = jobs.toxicity_scores(spark, large_tables).filter("held_out")
    labeled_df = held_out_df.join(Corpus(spark, large_tables).labels, "doc_id")
    rows = labeled_df.collect()
    false_positive_flags = [row.predicted for row in rows if not row.toxic]
    assert sum(false_positive_flags) < 0.01 * len(false_positive_flags)
    # Some low-quality documents are labeled toxic but no longer contain an insult, so near-perfect recall is only possible on prose.
    for quality_labels, min_recall in (((0, 1), 0.93), ((1,), 0.98)):
        true_positive_flags = [
            row.predicted for row in rows if row.toxic and row.quality in quality_labels
        ]
        assert sum(true_positive_flags) > min_recall * len(true_positive_flags)
