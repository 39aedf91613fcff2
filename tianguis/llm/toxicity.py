"""Scoring abusive language with a lexicon that tolerates misspellings and minds the context.

Each word that a Levenshtein automaton finds in the lexicon is evidence. It counts less for every
edit, much less inside quotation marks or next to a reporting word, and more next to "you". A logistic
curve turns the amount and the density of the evidence into a score. The lexicon starts from common
English insults; labelled documents add terms of any language and calibrate the curve.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.llm.arrays import parent_indices, sigmoid, sorted_distinct, window_hashes
from tianguis.llm.corpus import bounded_sample, clean_labels
from tianguis.llm.lexicon import FuzzyLexicon
from tianguis.llm.tasks import (
    Batches,
    Columns,
    map_text_column,
    map_batches,
    iter_text_batches,
    with_row_struct,
)
from tianguis.llm.texts import Texts, EncodedWords, byte_class
from tianguis.operators.staging import stage

# Everyday English insults, words that report someone else's speech, and words that address the reader.
SEED_TERMS = "asshole bastard bitch cretin dumbass idiot imbecile jackass moron scumbag stupid".split()
REPORTING_WORDS = frozenset(
    "called insult meaning means quote quoted said says slur term word wrote".split()
)
SECOND_PERSON_WORDS = frozenset("you your yours yourself".split())

# Signs that are typed in place of letters to get past filters.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
WORD_BYTES = byte_class(
    lambda byte: byte.isalnum() or not byte.isascii() or byte in b"@$!*"
)

CONTEXT_WORDS = 4
QUOTE_WORDS = 30
PER_EDIT = 0.5
IF_QUOTED = 0.25
IF_REPORTED = 0.4
IF_ADDRESSED = 1.5

# Before any label is seen: the odds that a word is abusive, and the toxic share of the documents that use one.
PRIOR_ODDS = 0.001
TOXIC_SHARE = 0.97
HIGH_CONFIDENCE_THRESHOLD = 0.875
MAX_TERMS = 5000
MAX_CACHED_WORDS = 150_000

REPORTS, ADDRESSES = -1.0, -2.0
SCORES_SCHEMA = "score double, n_hits long, evidence double, n_words long"


@dataclass(frozen=True)
class ToxicityModel:
    """The default needs no training.

    ``terms`` have weights from 0 to 1. ``harmless`` words resemble a term but are no misspelling of it.
    ``curve`` weighs a constant, the amount of evidence and its density.
    """

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, 1.0)
    )
    harmless: frozenset[str] = frozenset(
        "batch birch botch butch ditch hitch idiom maroon mormon pitch witch".split()
    )
    curve: tuple[float, ...] = (-5.0, 2.5, 25.0)

    def lexicon(self) -> FuzzyLexicon:
        """Sure terms tolerate one edit from five letters on, and two from nine."""
        sure = {
            term: (len(term) >= 5) + (len(term) >= 9)
            for term, weight in self.terms.items()
            if weight > HIGH_CONFIDENCE_THRESHOLD
        }
        return FuzzyLexicon(dict.fromkeys(self.terms, 0) | sure)


def _normalize_spelling(word: bytes) -> str:
    plain = word.decode(errors="replace").rstrip("@$!*").lstrip("*").lower()
    if not (plain.isalpha() or plain.isdigit()):
        plain = plain.translate(LEETSPEAK_TABLE)
    return (
        REPEATED_CHAR_PATTERN.sub(r"\1", plain)
        if REPEATED_CHAR_PATTERN.search(plain)
        else plain
    )


def _calibration_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.sqrt(evidence / (n_words + 20))]
    )


def _context_factors(
    texts: Texts, words: EncodedWords, meanings: np.ndarray, hits: np.ndarray
) -> np.ndarray:
    """How much the words and quotation marks around each hit raise or lower it."""
    doc = words.text_of(hits)
    first = words.bounds[doc]
    stop = words.bounds[doc + 1]

    def is_near(meaning: float) -> np.ndarray:
        cues = np.flatnonzero(meanings == meaning)
        window = np.maximum(hits - CONTEXT_WORDS, first), np.minimum(
            hits + CONTEXT_WORDS + 1, stop
        )
        return cues.searchsorted(window[0]) < cues.searchsorted(window[1])

    marks = np.append(np.flatnonzero(texts.data == ord('"')), len(texts.raw))
    closing = marks.searchsorted(words.first_bytes[hits])
    mark_words = words.first_bytes.searchsorted(marks)
    quoted = ((closing - marks.searchsorted(texts.bounds[doc])) % 2 == 1) & (
        marks[closing] < texts.bounds[doc + 1]
    )
    quoted &= mark_words[closing] - mark_words[closing - 1] <= QUOTE_WORDS
    speech = np.where(
        quoted, IF_QUOTED, np.where(is_near(ADDRESSES), IF_ADDRESSED, 1.0)
    )
    return speech * np.where(is_near(REPORTS), IF_REPORTED, 1.0)


class _Scorer:
    """Scores one portion of texts after another, and remembers what the words of its task mean."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._lexicon = model.lexicon()
        self._remembered = None

    def _meaning(self, word: bytes) -> float:
        """The word's weight as evidence, or the kind of cue that it is."""
        spelling = _normalize_spelling(word)
        if spelling in REPORTING_WORDS or spelling in SECOND_PERSON_WORDS:
            return REPORTS if spelling in REPORTING_WORDS else ADDRESSES
        found = self._lexicon.closest(spelling)
        if found is None or (found[0] and spelling in self._model.harmless):
            return 0.0
        return self._model.terms[found[1]] * PER_EDIT ** found[0]

    def __call__(self, texts: Texts) -> Columns:
        self._remembered = self._remembered or lru_cache(MAX_CACHED_WORDS)(
            self._meaning
        )
        texts = texts.with_plain_marks()
        words = texts.words(WORD_BYTES)
        meanings = words.each(self._remembered, np.float32)
        hits = np.flatnonzero(meanings > 0)
        doc = words.text_of(hits)
        weights = meanings[hits] * _context_factors(texts, words, meanings, hits)

        # A doubtful word gets no more certain by being repeated.
        _, spelling, repeats = np.unique(
            doc << 32 | words.codes[hits], return_inverse=True, return_counts=True
        )
        weights /= np.where(
            meanings[hits] > HIGH_CONFIDENCE_THRESHOLD, 1, repeats[spelling]
        )

        evidence = np.bincount(doc, weights, len(texts))
        n_words = np.diff(words.bounds)
        return {
            "score": sigmoid(
                _calibration_features(evidence, n_words) @ self._model.curve
            ),
            "n_hits": np.bincount(doc, minlength=len(texts)),
            "evidence": evidence,
            "n_words": n_words,
        }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """For each row (``doc_id``, ``text``): ``doc_id``, a ``score`` from 0 to 1, ``n_hits``, ``evidence``, ``n_words``.

    There is no shuffle. A null or empty text has no evidence and gets the score of any other such
    text. Texts of any length are read whole. Null ids and repeated rows are scored like other rows.
    Other columns are ignored; no rows give no rows.
    """
    return map_text_column(docs.select("doc_id", "text"), _Scorer(model), SCORES_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """The rows, with all their columns, whose ``score_toxicity`` is below ``threshold``."""
    scored = map_text_column(
        with_row_struct(docs, "text"), _Scorer(model), SCORES_SCHEMA
    )
    return scored.filter(F.col("score") < threshold).select("row.*")


def _compute_minhashes(texts: Texts) -> Columns:
    """A min-hash of each text, which most of its near copies share."""
    words = texts.words(WORD_BYTES)
    each_text = np.split(words.hashes(), words.bounds[1:-1])
    least = [window_hashes(hashes, min(3, len(hashes))).min() for hashes in each_text]
    return {"family": np.array(least).view(np.int64)}


def _word_counts(batches: Batches) -> Iterator[Columns]:
    """In how many toxic and clean documents each word stands, apart for the calibrating ones."""
    for rows, texts in iter_text_batches(batches):
        words = texts.with_plain_marks().words(WORD_BYTES)
        spellings = pa.array(
            map(_normalize_spelling, words.vocabulary.to_pylist()), pa.string()
        ).dictionary_encode()
        uses = (
            parent_indices(words.bounds) << 32
            | spellings.indices.to_numpy()[words.codes]
        )
        doc, word = np.divmod(sorted_distinct(uses), 1 << 32)
        cell = (
            4 * word
            + 2 * rows["calibrates"].to_numpy(zero_copy_only=False)[doc]
            + rows["label"].to_numpy()[doc]
        )
        counts = np.bincount(cell, minlength=4 * len(spellings.dictionary)).reshape(
            -1, 2
        )
        used = np.flatnonzero(counts.any(axis=1))
        yield {
            "word": spellings.dictionary.take(used // 2),
            "calibrates": used % 2 == 1,
            "n_clean": counts[used, 0],
            "n_toxic": counts[used, 1],
        }


def _flag_fuzzy_matches(words: Texts, lexicon: FuzzyLexicon) -> Columns:
    return {
        "resembles": [
            lexicon.closest(word.decode()) is not None for word in words.split()
        ]
    }


def _learn_lexicon(counts: DataFrame, start: ToxicityModel) -> ToxicityModel:
    """Add the words that are more likely abusive than not, and the ordinary words that resemble any term."""
    totals = {name: F.sum(name) for name in ("n_toxic", "n_clean")}
    sums = [total.alias(name) for name, total in totals.items()]
    words = stage(counts.groupBy("word").agg(*sums), **totals)
    n_toxic, n_clean = (words.facts[name] or 0 for name in totals)
    share = (n_toxic + 1) / (n_toxic + n_clean + 2)

    log_odds = (
        math.log(PRIOR_ODDS)
        + F.col("n_toxic") * math.log(TOXIC_SHARE / share)
        + F.col("n_clean") * math.log((1 - TOXIC_SHARE) / (1 - min(share, TOXIC_SHARE)))
    )
    likely = words.frame.select("word", log_odds.alias("log_odds")).filter(
        "log_odds > 0 and word != ''"
    )
    learnt = {
        word: float(sigmoid(odds))
        for word, odds in likely.orderBy(F.desc("log_odds"), "word").take(MAX_TERMS)
    }
    model = replace(start, terms=learnt | dict(start.terms))

    ordinary = words.frame.filter("n_clean >= 2 and n_clean > n_toxic").withColumn(
        "text", F.col("word")
    )
    resembling = partial(_flag_fuzzy_matches, lexicon=model.lexicon())
    alike = map_text_column(ordinary, resembling, "resembles boolean").filter(
        "resembles"
    )
    harmless = {
        row.word for row in alike.orderBy(F.desc("n_clean"), "word").take(MAX_TERMS)
    }
    return replace(model, harmless=start.harmless | harmless)


def _fit_calibration(
    inputs: np.ndarray, labels: np.ndarray, start: tuple[float, ...]
) -> tuple[float, ...]:
    """Logistic regression by damped Newton steps. A prior holds each weight to about half its size from ``start``."""
    curve = prior = np.array(start)
    precision = np.diag(4 / np.maximum(prior**2, 1))
    for _ in range(200):
        chances = sigmoid(inputs @ curve)
        gradient = inputs.T @ (chances - labels) + precision @ (curve - prior)
        step = np.linalg.solve(
            (inputs.T * chances * (1 - chances)) @ inputs + precision, gradient
        )
        curve = curve - step / (1 + math.sqrt(abs(gradient @ step)))
    return tuple(curve.tolist())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    start: ToxicityModel | None = None,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Extend and calibrate ``start`` on at most ``max_examples`` of the ``labels`` (``doc_id``, ``label``).

    Near copies count once, so that the rare words of one much-copied text do not become terms. The
    curve is fitted on a quarter of the examples, scored with the terms of the other three quarters.
    See ``usable_labels`` for odd labels. Without examples the result is ``start``.
    """
    start = start or ToxicityModel()
    chosen = F.broadcast(bounded_sample(clean_labels(labels), max_examples))
    labelled = (
        docs.select("doc_id", "text")
        .join(chosen, "doc_id")
        .selectExpr("label", "text", "text as example")
    )
    families = map_text_column(labelled, _compute_minhashes, "family long").groupBy(
        "family", "label"
    )
    distinct = families.agg(F.min("example").alias("text"))
    examples = stage(distinct.withColumn("calibrates", F.col("family") % 4 == 0)).frame

    schema = "word string, calibrates boolean, n_clean long, n_toxic long"
    counts = stage(map_batches(examples, _word_counts, schema)).frame
    trial = _Scorer(_learn_lexicon(counts.filter("not calibrates"), start))
    scored = map_text_column(
        examples.filter("calibrates"), trial, SCORES_SCHEMA
    ).orderBy("family", "label")
    outcomes = scored.select("evidence", "n_words", "label").take(max_examples)
    evidence, n_words, truth = np.array(outcomes).reshape(-1, 3).T
    return replace(
        _learn_lexicon(counts, start),
        curve=_fit_calibration(
            _calibration_features(evidence, n_words), truth, start.curve
        ),
    )
