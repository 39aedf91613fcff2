import random

import numpy as np
import pytest

from tests.llm.samples import documents, generate_text, words
from tianguis.llm import jobs
from tianguis.llm.corpus import Corpus
from tianguis.llm.quality import (
    STATISTICS,
    VARIANCE_FLOOR,
    document_statistics,
    fit_quality,
    score_quality,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_document_statistics_match_hand_computed_values(spark):
    rows = document_statistics(
        documents(spark, ["ab", "ab ab ab ab\nNo. 7!", "7!", None], n_partitions=1)
    ).collect()
    features = dict(zip(STATISTICS, rows[1].statistics, strict=True))
    assert np.expm1(
        [features.pop("length"), features.pop("word_length")]
    ) == pytest.approx([6, 13 / 6])
    byte_ratios = dict.fromkeys(
        ["capitals", "digits", "full_stops", "exclamations", "line_breaks"], 1 / 18
    )
    word_ratios = {
        "short_words": 1,
        "echoes": 3 / 6,
        "repeats": 3 / 6,
        "top_word": 3 / 6,
        "repeated_triples": 1 / 6,
    }
    actual_ratios = {
        name: np.sin(value) ** 2 for name, value in features.items() if value
    }
    assert actual_ratios == pytest.approx(byte_ratios | word_ratios) and not any(
        rows[3].statistics
    )


def test_log_odds_match_regularized_qda_formula(spark):
    rng = random.Random(1)
    texts = [
        (
            generate_text(rng, rng.randint(30, 200))
            if i % 3
            else " | ".join(words(rng, 50))
        )
        for i in range(150)
    ]
    features_df = document_statistics(documents(spark, texts))
    labels_df = spark.createDataFrame(
        [(i, int(i % 3 > 0)) for i in range(150)]
        + [(1, 1), (None, 0), (2, None), (999, 0)],
        LABELS_SCHEMA,
    )
    log_odds = [
        row.log_odds
        for row in score_quality(
            features_df, fit_quality(features_df, labels_df, 0.2, 0.1)
        ).collect()
    ]

    features = np.array([row.statistics for row in features_df.collect()])
    is_positive = np.arange(150) % 3 > 0
    pooled_cov = sum(
        np.cov(features[mask].T, bias=True) * mask.mean()
        for mask in (is_positive, ~is_positive)
    )

    def log_density(mask):
        blended_cov = 0.8 * np.cov(features[mask].T, bias=True) + 0.2 * pooled_cov
        covariance = 0.9 * blended_cov + np.diag(
            0.1 * np.diag(pooled_cov) + VARIANCE_FLOOR
        )
        centered = features - features[mask].mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        return np.log(mask.sum() + 1) - 0.5 * (
            squared_distances + np.linalg.slogdet(covariance)[1]
        )

    assert log_odds == pytest.approx(
        log_density(is_positive) - log_density(~is_positive), rel=1e-6
    )
    assert (np.array(log_odds) > 0).tolist() == is_positive.tolist()


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (3, 1), (4, 0), (4, 1)], None)],
)
def test_handles_edge_cases_and_insufficient_labels(spark, labels, score):
    rows = [
        (1, None),
        (2, ""),
        (None, "x"),
        (3, "a b"),
        (3, "a b"),
        (4, generate_text(random.Random(2), 400_000)),
    ]
    features_df = document_statistics(
        documents(spark, rows, ["statistics", "label", "score"])
    )
    model = fit_quality(features_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    actual = [row.score for row in score_quality(features_df, model).collect()]
    assert (
        len(actual) == 6
        and all(0 <= value <= 1 for value in actual)
        and actual[0] == actual[1]
        and actual[3] == actual[4]
    )
    assert score is None or actual == pytest.approx([score] * 6)


def test_handles_empty_input(spark):
    features_df = document_statistics(documents(spark, []))
    assert (
        score_quality(
            features_df,
            fit_quality(features_df, spark.createDataFrame([], LABELS_SCHEMA)),
        ).collect()
        == []
    )


def test_held_out_accuracy(spark, large_tables):
    held_out_df = jobs.quality_scores(spark, large_tables).filter("held_out")
    labeled_df = held_out_df.join(Corpus(spark, large_tables).labels, "doc_id")
    pairs = [(row.quality, row.predicted) for row in labeled_df.collect()]
    assert pairs.count((1, 0)) < 0.03 * pairs.count((1, 1)) and pairs.count(
        (0, 1)
    ) < 0.05 * pairs.count((0, 0))
