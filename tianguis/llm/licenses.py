"""Detect licence text in documents with a suffix automaton over the words of all templates.

Each text is streamed through the automaton to compute its matching statistics: for every word, the
longest word sequence ending there that occurs in some template. Long matches that appear in the same
order in both the text and a template are chained, across filled-in names and small edits, into a span
that covers part of that template.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tianguis.llm.arrays import lengths_to_offsets
from tianguis.llm.license_texts import TEMPLATES, LicenseTemplate
from tianguis.llm.suffix_automaton import SuffixAutomaton
from tianguis.llm.tasks import Columns, map_text_column
from tianguis.llm.texts import LETTERS_AND_DIGITS, Texts

MIN_MATCH_WORDS = 4
MAX_GAP_WORDS = 20
# A partial match on a one-line notice is not meaningful, so templates up to this length must match in full.
NOTICE_WORDS = 12

FINDINGS_SCHEMA = """n_words long, mentions array<struct<label: string, start: long>>,
    spans array<struct<label: string, start: long, stop: long, coverage: double>>"""


class MatchChain(NamedTuple):
    """Matches in text words [``start``, ``stop``) that cover ``covered`` template words, up to ``template_stop``."""

    covered: int
    start: int
    stop: int
    template: int
    template_stop: int


def _chain_matches(matches: list[MatchChain]) -> Iterator[MatchChain]:
    """Yield the highest-coverage chain ending at each match, in text order."""
    active_chains: dict[int, list[MatchChain]] = defaultdict(list)
    for match in matches:
        reachable = [
            chain
            for chain in active_chains[match.template]
            if match.start - chain.stop <= MAX_GAP_WORDS
        ]
        best = match
        for chain in reachable:
            gain = min(
                match.covered,
                match.stop - chain.stop,
                match.template_stop - chain.template_stop,
            )
            if gain > 0 and chain.covered + gain > best.covered:
                best = match._replace(covered=chain.covered + gain, start=chain.start)
        active_chains[match.template] = [*reachable, best]
        yield best


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._templates = templates
        self._min_coverage = min_coverage
        words = (
            Texts.of(pa.array([template.text for template in templates], pa.string()))
            .lower()
            .words(LETTERS_AND_DIGITS)
        )
        sequences = [
            codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])
        ]
        self._vocabulary = words.vocabulary
        self._lengths = [len(sequence) for sequence in sequences]
        self._automaton = SuffixAutomaton(sequences)
        self._pairs = np.unique(self._pair_keys(words.codes[:-1], words.codes[1:]))
        self._short_endings = [
            sequence[-1]
            for sequence in sequences
            if 0 < len(sequence) < MIN_MATCH_WORDS
        ]

    def _pair_keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self._vocabulary) + second

    def _stretches(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate token ranges to scan. A match cannot span a bigram that occurs in no template."""
        positions = np.flatnonzero(tokens >= 0)
        if not len(positions):
            return positions, positions
        continues_run = (np.diff(positions) == 1) & np.isin(
            self._pair_keys(tokens[positions[:-1]], tokens[positions[1:]]), self._pairs
        )
        run_bounds = np.flatnonzero(
            np.r_[True, ~continues_run | np.isin(positions[1:], bounds), True]
        )
        n_short_endings = np.diff(
            lengths_to_offsets(np.isin(tokens[positions], self._short_endings))[
                run_bounds
            ]
        )
        is_candidate = (np.diff(run_bounds) >= MIN_MATCH_WORDS) | (n_short_endings > 0)
        return (
            positions[run_bounds[:-1][is_candidate]],
            positions[run_bounds[1:][is_candidate] - 1] + 1,
        )

    def _matches(self, tokens: list[int], offset: int) -> Iterator[MatchChain]:
        """Yield full matches of short templates and maximal matches within long templates."""
        statistics = [*self._automaton.matching_statistics(tokens), (0, 0)]
        for position, (length, state) in enumerate(statistics[:-1]):
            stop = offset + position + 1
            for template in self._automaton.whole_sequences(state):
                size = self._lengths[template]
                if size <= min(length, NOTICE_WORDS):
                    yield MatchChain(size, stop - size, stop, template, size)
            if length >= max(MIN_MATCH_WORDS, statistics[position + 1][0]):
                for template, template_stop in self._automaton.ends[state]:
                    if self._lengths[template] > NOTICE_WORDS:
                        yield MatchChain(
                            length, stop - length, stop, template, template_stop
                        )

    def _spans(
        self, matches: list[MatchChain], n_words: int
    ) -> list[tuple[str, int, int, float]]:
        """Return the spans that meet the minimum coverage. On overlap, keep the one with the most matched words."""
        spans, occupied = [], np.zeros(n_words, bool)
        chains = sorted(
            _chain_matches(matches),
            key=lambda chain: (-chain.covered, self._lengths[chain.template], chain),
        )
        for chain in chains:
            coverage = chain.covered / self._lengths[chain.template]
            if (
                coverage >= self._min_coverage
                and not occupied[chain.start : chain.stop].any()
            ):
                occupied[chain.start : chain.stop] = True
                spans.append(
                    (
                        self._templates[chain.template].label,
                        chain.start,
                        chain.stop,
                        coverage,
                    )
                )
        return sorted(spans, key=lambda span: span[1])

    def __call__(self, texts: Texts) -> Columns:
        words = texts.lower().words(LETTERS_AND_DIGITS)
        tokens = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        n_words, (starts, stops) = np.diff(words.bounds), self._stretches(
            tokens, words.bounds
        )
        mentions = [[]] * len(texts)
        spans = [[]] * len(texts)
        token_ranges = zip(
            words.text_of(starts).tolist(), starts.tolist(), stops.tolist(), strict=True
        )
        for doc, doc_ranges in groupby(
            token_ranges, key=lambda token_range: token_range[0]
        ):
            doc_start = int(words.bounds[doc])
            matches = [
                match
                for _, start, stop in doc_ranges
                for match in self._matches(
                    tokens[start:stop].tolist(), start - doc_start
                )
            ]
            name_matches = [
                match for match in matches if self._templates[match.template].mention
            ]
            mentions[doc] = [
                (self._templates[match.template].label, match.start)
                for match in name_matches
            ]
            text_matches = [
                match
                for match in matches
                if not self._templates[match.template].mention
            ]
            spans[doc] = self._spans(text_matches, n_words[doc])
        return {"n_words": n_words, "mentions": mentions, "spans": spans}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, licence ``mentions`` and template ``spans`` per row (``doc_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, and are
    indexed from 0. A mention has a ``label`` and a ``start`` word index. A span also has an exclusive
    ``stop`` index and the ``coverage`` of its template. No shuffle is required.

    A null or empty text has no words and no findings. Texts are never truncated. If two templates match
    the same number of words, the shorter is preferred. Null ids and duplicate rows are scanned like any
    other row. Other columns are ignored; empty input produces empty output.
    """
    return map_text_column(
        docs.select("doc_id", "text"),
        _LicenseScanner(templates, min_coverage),
        FINDINGS_SCHEMA,
    )
