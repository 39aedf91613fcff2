"""Text quality classification using regularised quadratic discriminant analysis on document statistics.

Each class is a Gaussian with its own covariance: high-quality text clusters tightly, while low-quality text
deviates in many directions. The covariances are shrunk toward the pooled covariance and toward a diagonal.
Scoring compares the two log-densities using precomputed Cholesky factors.

See Friedman, "Regularized discriminant analysis", 1989.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tianguis.llm.arrays import (
    run_start_mask,
    to_list_array,
    unpack_list_array,
    parent_indices,
    run_offsets,
    sigmoid,
    sorted_distinct,
    window_hashes,
)
from tianguis.llm.corpus import clean_labels
from tianguis.llm.tasks import Batches, Columns, map_text_column, map_batches
from tianguis.llm.texts import NOT_WHITE_SPACE, Texts, byte_class

BYTE_CLASSES = {
    "capitals": byte_class(bytes.isupper),
    "digits": byte_class(bytes.isdigit),
    "full_stops": byte_class(lambda byte: byte == b"."),
    "commas": byte_class(lambda byte: byte in b",;:"),
    "exclamations": byte_class(lambda byte: byte in b"!?"),
    "symbols": byte_class(lambda byte: byte in b"#$%&*+<=>[\\]^`{|}~"),
    "line_breaks": byte_class(lambda byte: byte == b"\n"),
}
WORD_RATIOS = ("short_words", "echoes", "repeats", "top_word", "repeated_triples")
STATISTICS = ("length", "word_length", *BYTE_CLASSES, *WORD_RATIOS)

# Minimum variance per feature, so that a constant feature cannot make a covariance matrix singular.
VARIANCE_FLOOR = 1e-6


def _compute_statistics(texts: Texts) -> Columns:
    """Compute features, log-transforming sizes and arcsine-square-root-transforming ratios to be more Gaussian."""
    words = texts.words(NOT_WHITE_SPACE)
    n_words = np.diff(words.bounds)
    n_bytes = np.diff(texts.bounds)
    doc_idx = parent_indices(words.bounds)
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]

    def count_per_doc(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts))

    doc_word_keys = np.sort(doc_idx << 32 | words.codes)
    run_bounds = run_offsets(doc_word_keys)
    top_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_repeats, doc_word_keys[run_bounds[:-1]] >> 32, np.diff(run_bounds) - 1
    )
    in_same_doc = doc_idx[:-2] == doc_idx[2:]
    trigram_keys = (
        doc_idx[2:] << 40
        | (window_hashes(words.codes.astype(np.uint64), 3) >> 24).view(np.int64)
    )[in_same_doc]

    class_positions = (
        np.flatnonzero(texts.is_in(table)) for table in BYTE_CLASSES.values()
    )
    byte_counts = [
        np.diff(positions.searchsorted(texts.bounds)) for positions in class_positions
    ]
    word_counts = [
        count_per_doc(doc_idx[(word_lengths >= 2) & (word_lengths <= 3)]),
        count_per_doc(doc_idx[~run_start_mask(words.codes, doc_idx)]),
        n_words - count_per_doc(doc_word_keys[run_bounds[:-1]] >> 32),
        top_word_repeats,
        count_per_doc(trigram_keys >> 40)
        - count_per_doc(sorted_distinct(trigram_keys) >> 40),
    ]
    ratios = np.vstack(
        [byte_counts / np.maximum(n_bytes, 1), word_counts / np.maximum(n_words, 1)]
    )
    log_sizes = np.log1p(
        [n_words, count_per_doc(doc_idx, word_lengths) / np.maximum(n_words, 1)]
    )
    features = np.vstack([log_sizes, np.arcsin(np.sqrt(ratios))]).T
    return {
        "statistics": to_list_array(
            features.ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
        )
    }


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` listed in ``STATISTICS`` for each (``doc_id``, ``text``) row.

    No statistic depends on a language's vocabulary. Null or empty text yields zeros, and texts are never
    truncated. Null ids and duplicate rows are processed like any other row. Other columns are ignored.
    """
    return map_text_column(
        docs.select("doc_id", "text"), _compute_statistics, "statistics array<double>"
    )


def _feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return unpack_list_array(batch["statistics"])[0].reshape(len(batch), -1)


@dataclass(frozen=True)
class Gaussian:
    """Per-class parameters: mean, inverse Cholesky factor of the covariance, and log prior minus log determinant."""

    mean: np.ndarray
    whitener: np.ndarray
    offset: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            float(np.log(prior) - np.log(np.diag(factor)).sum()),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-density plus the log prior, up to a constant shared by all classes."""
        return self.offset - 0.5 * (
            ((features - self.mean) @ self.whitener.T) ** 2
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional Gaussians for label 0 (``junk``) and label 1 (``good``)."""

    junk: Gaussian
    good: Gaussian


def _compute_moments(batches: Batches) -> Iterator[Columns]:
    """Accumulate per-label counts, sums and cross-products as the Gram matrix of a constant 1 and the features."""
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        design_matrix = np.column_stack([np.ones(len(batch)), _feature_matrix(batch)])
        for label in (0, 1):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield {"cell": np.flatnonzero(moments), "value": moments[moments != 0]}


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.6,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on all ``document_statistics`` rows with a match in ``labels`` (``doc_id``, ``label``).

    ``pooling`` is the weight of the pooled covariance, and ``shrinkage`` the weight of its diagonal. Tasks emit
    only fixed-size aggregates. See ``clean_labels`` for how invalid labels are handled. If either class is
    missing, every score is the smoothed proportion of label 1, which is 0.5 when there are no labels.
    """
    examples = statistics.join(clean_labels(labels).hint("merge"), "doc_id")
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    cell_totals = (
        map_batches(examples, _compute_moments, "cell int, value double")
        .groupBy("cell")
        .sum("value")
    )
    for cell, value in cell_totals.take(moments.size):
        moments.flat[cell] = value

    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        mean = np.zeros(len(STATISTICS))
        covariance = np.eye(len(STATISTICS))
        return QualityModel(*(Gaussian.of(mean, covariance, prior) for prior in priors))
    means = moments[:, 0, 1:] / counts[:, None]
    class_covs = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_cov = np.average(class_covs, axis=0, weights=counts)
    blended_covs = (1 - pooling) * class_covs + pooling * pooled_cov
    covariances = (1 - shrinkage) * blended_covs + np.diag(
        shrinkage * np.diag(pooled_cov) + VARIANCE_FLOOR
    )
    return QualityModel(*map(Gaussian.of, means, covariances, priors))


def _score_batches(batches: Batches, model: QualityModel) -> Iterator[Columns]:
    for batch in batches:
        features = _feature_matrix(batch)
        log_odds = model.good.log_density(features) - model.junk.log_density(features)
        yield {
            "doc_id": batch["doc_id"],
            "score": sigmoid(log_odds),
            "log_odds": log_odds,
        }


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of label 1) and ``log_odds`` per ``document_statistics`` row.

    The log-odds can still rank documents whose scores round to 0 or 1. Empty input yields empty output.
    """
    return map_batches(
        statistics,
        partial(_score_batches, model=model),
        "doc_id long, score double, log_odds double",
    )
